WITH compared AS (
    SELECT topic, partition_id, msg_offset, column_name,
        max(content) FILTER (side = 'before') AS old_value, max(content) FILTER (side = 'row') AS new_value,
        bool_and(bool_and(fits)) OVER (PARTITION BY topic, partition_id, msg_offset) AS both_valid
    FROM ${cdc/image_cells}
    GROUP BY topic, partition_id, msg_offset, column_name
)
SELECT topic, partition_id, msg_offset, column_name, source_table, id::BIGINT AS id, cdc_ts AS changed_at,
    old_value, new_value
FROM compared JOIN ${cdc/valid_changes} USING (topic, partition_id, msg_offset)
WHERE op = 'u' AND both_valid AND old_value IS DISTINCT FROM new_value
