WITH entered AS (
    SELECT DISTINCT ON (id) attend_dt, timezone('UTC', cdc_ts)::DATE - attend_dt AS delay
    FROM attendance_history
    WHERE op = 'c'
    ORDER BY id, cdc_ts, cdc_seq
)
SELECT date_trunc('month', attend_dt)::DATE AS month_start, count(*) AS entries,
    count(*) FILTER (delay > 0) AS late_entries, count(*) FILTER (delay > 7) AS over_week,
    max(delay)::INT AS max_delay, avg(delay) AS mean_delay
FROM entered
WHERE attend_dt IS NOT NULL
GROUP BY ALL
