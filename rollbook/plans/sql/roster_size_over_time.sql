WITH spans AS (
    SELECT *, lead(from_dt, 1, DATE '9999-12-31') OVER (PARTITION BY id ORDER BY cdc_ts, cdc_seq) AS until_dt
    FROM (SELECT *, timezone('UTC', cdc_ts)::DATE AS from_dt FROM enrollment_history)
), days AS (
    SELECT schedule_id, from_dt AS change_dt FROM spans
    UNION
    SELECT schedule_id, until_dt FROM spans WHERE until_dt < DATE '9999-12-31'
), sizes AS (
    SELECT schedule_id, change_dt,
        count(DISTINCT student_id) FILTER (op <> 'd' AND from_dt <= change_dt AND change_dt < until_dt) AS roster_size
    FROM days JOIN spans USING (schedule_id)
    GROUP BY ALL
)
SELECT *, roster_size - lag(roster_size, 1, 0) OVER (PARTITION BY schedule_id ORDER BY change_dt) AS net_change
FROM sizes
QUALIFY net_change <> 0
