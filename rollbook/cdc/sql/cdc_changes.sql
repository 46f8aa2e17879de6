WITH known AS (
    SELECT * FROM ${plans/history_current_state} WHERE source_table = 'course_attendance'
), fresh AS (
    SELECT id::VARCHAR AS id, student_id::VARCHAR AS student_id, schedule_id::VARCHAR AS schedule_id, attend_dt
    FROM course_attendance
)
SELECT coalesce(k.id, f.id) AS id,
    CASE WHEN k.id IS NULL THEN 'c' WHEN f.id IS NULL THEN 'd' ELSE 'u' END AS op,
    1747008000000 AS ts_ms,
    k.student_id AS before_student_id, k.schedule_id AS before_schedule_id, k.attend_dt AS before_attend_dt,
    f.student_id AS after_student_id, f.schedule_id AS after_schedule_id, f.attend_dt AS after_attend_dt
FROM known k FULL JOIN fresh f ON k.id = f.id
WHERE (k.id, k.student_id, k.schedule_id, k.attend_dt) IS DISTINCT FROM (f.id, f.student_id, f.schedule_id, f.attend_dt)
