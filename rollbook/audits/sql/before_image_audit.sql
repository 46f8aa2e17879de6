WITH images AS (
    SELECT topic, partition_id, msg_offset, side, list((column_name, content) ORDER BY column_name) AS cells
    FROM ${cdc/image_cells}
    GROUP BY ALL
    HAVING bool_and(fits)
), steps AS (
    SELECT source_table, id::BIGINT AS id, cdc_ts, op,
        if(op = 'd', own.cells, earlier.cells) AS found, if(op = 'd', NULL, own.cells) AS made,
        min({'msg_offset': msg_offset, 'topic': topic, 'partition_id': partition_id}) AS sent
    FROM ${cdc/valid_changes}
    JOIN (FROM images WHERE side = 'row') own USING (topic, partition_id, msg_offset)
    LEFT JOIN (FROM images WHERE side = 'before') earlier USING (topic, partition_id, msg_offset)
    GROUP BY ALL
)
SELECT sent.topic, sent.partition_id, sent.msg_offset, source_table, id, op, lag(cdc_ts) OVER w AS lost_after,
    cdc_ts AS lost_before
FROM steps
WINDOW w AS (PARTITION BY source_table, id ORDER BY cdc_ts, sent)
QUALIFY found IS NOT NULL AND lag(made) OVER w IS NOT NULL AND found IS DISTINCT FROM lag(made) OVER w
