WITH versions AS (
    SELECT DISTINCT * FROM ${plans/stored_versions}
), originals AS (
    SELECT * EXCLUDE (cdc_seq), min(cdc_seq) AS cdc_seq FROM versions GROUP BY ALL
), ordered AS (
    SELECT *, lag(op) OVER (PARTITION BY source_table, id ORDER BY cdc_ts, cdc_seq) AS previous FROM originals
)
SELECT source_table, id, cdc_ts, cdc_seq, op,
    CASE
        WHEN previous IS NULL AND op IN ('u', 'd') THEN 'no_create'
        WHEN previous <> 'd' AND op = 'c' THEN 'double_create'
        WHEN previous = 'd' AND op IN ('u', 'd') THEN 'after_delete'
    END AS finding
FROM ordered
WHERE finding IS NOT NULL
UNION ALL
SELECT source_table, id, cdc_ts, cdc_seq, op, 'replay'
FROM versions ANTI JOIN originals USING (source_table, id, cdc_ts, cdc_seq)
