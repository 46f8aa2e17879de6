SELECT schedule_id, attend_dt, count(DISTINCT student_id) AS student_attending
FROM course_attendance
WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL AND attend_dt IS NOT NULL
GROUP BY ALL
