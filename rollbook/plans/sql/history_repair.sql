WITH versions AS ${plans/extended_versions}, newest AS (
    SELECT source_table, id, max(cdc_ts) AS last_change FROM versions GROUP BY ALL
), repairs AS (
    SELECT s.*, if(status = 'differs', 'u', 'c') AS op
    FROM ${audits/source_history_reconciliation} JOIN ${plans/source_rows} s USING (source_table, id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, cdc_ts, cdc_seq, topic, partition_id), 'd' AS op
    FROM ${plans/current_of_versions} ANTI JOIN ${plans/source_rows} USING (source_table, id)
)
SELECT repairs.*, greatest(TIMESTAMPTZ '2025-05-12 00:00:00+00', last_change + INTERVAL 1 MILLISECOND) AS cdc_ts,
    -1::BIGINT AS cdc_seq
FROM repairs LEFT JOIN newest USING (source_table, id)
