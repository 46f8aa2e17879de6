WITH versions AS (
    SELECT DISTINCT *, (course_id, lecturer_id, start_dt, end_dt, course_days) AS content FROM schedule_history
), turns AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY cdc_ts, cdc_seq)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd' OR lag(content) OVER w IS DISTINCT FROM content
)
SELECT id, (count_if(op <> 'd') OVER w)::INT AS period_no, course_id, lecturer_id, start_dt, end_dt, course_days,
    cdc_ts AS valid_from, lead(cdc_ts) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY cdc_ts, cdc_seq)
QUALIFY op <> 'd'
