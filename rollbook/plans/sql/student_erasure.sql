WITH versions AS (
    SELECT DISTINCT * FROM ${plans/stored_versions} WHERE source_table IN ('enrollment', 'course_attendance')
), staying AS (
    SELECT student_id FROM ${plans/current_of_versions}
    WHERE coalesce(enroll_dt, attend_dt) >= DATE '2023-08-01' AND student_id IS NOT NULL
), judged AS (
    SELECT *, student_id IS NULL OR student_id IN (FROM staying) AS stays FROM versions
)
SELECT source_table, id, student_id, schedule_id, academic_year, semester, enroll_dt, attend_dt, op, cdc_ts, cdc_seq
FROM judged
QUALIFY stays AND first(stays) OVER (PARTITION BY source_table, id ORDER BY cdc_ts DESC, cdc_seq DESC)
