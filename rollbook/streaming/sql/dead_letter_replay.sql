WITH cells AS (
    SELECT *,
        CASE WHEN kind = 'date' AND written_as = 'VARCHAR' AND regexp_full_match(written, '(19|2[012])\d\d-\d\d-\d\d')
            THEN try_cast(written AS DATE)::VARCHAR END AS repaired
    FROM ${cdc/image_cells}
    WHERE side = 'row'
), retried AS (
    SELECT topic, partition_id, msg_offset, bool_and(fits OR repaired IS NOT NULL) AS recovered,
        CASE WHEN recovered THEN map(list(column_name), list(coalesce(repaired, content))) END AS cell
    FROM cells
    GROUP BY topic, partition_id, msg_offset
    HAVING NOT bool_and(fits)
)
SELECT topic, partition_id, msg_offset, source_table, op, make_timestamptz(ts_ms * 1000) AS cdc_ts, recovered,
    cell['id'] AS id, cell['start_dt']::DATE AS start_dt, cell['end_dt']::DATE AS end_dt,
    cell['enroll_dt']::DATE AS enroll_dt, cell['attend_dt']::DATE AS attend_dt
FROM retried JOIN ${cdc/parsed_messages} USING (topic, partition_id, msg_offset)
