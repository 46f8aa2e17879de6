SELECT * FROM (SELECT DISTINCT * FROM enrollment_history)
WINDOW w AS (PARTITION BY id ORDER BY cdc_ts, cdc_seq)
QUALIFY (lead(cdc_ts) OVER w < TIMESTAMPTZ '2024-01-01 00:00:00+00') IS NOT TRUE
