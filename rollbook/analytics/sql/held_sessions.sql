-- The days within a schedule's dates on which anyone attended it, numbered.
SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY attend_dt) AS session_no,
    count(*) OVER (PARTITION BY schedule_id) AS sessions_held
FROM (
    SELECT DISTINCT schedule_id, attend_dt
    FROM course_attendance a JOIN course_schedule s ON s.id = a.schedule_id
    WHERE student_id IS NOT NULL AND attend_dt BETWEEN start_dt AND end_dt
)
