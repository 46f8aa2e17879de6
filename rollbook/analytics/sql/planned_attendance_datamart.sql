WITH members AS (
    SELECT DISTINCT schedule_id, student_id, coalesce(semester, 0) AS semester
    FROM enrollment
    WHERE student_id IS NOT NULL
), visits AS (
    SELECT DISTINCT schedule_id, student_id, attend_dt AS session_dt, true AS came FROM course_attendance
)
SELECT semester, ((session_dt - start_dt) // 7 + 1)::INT AS week_id, coalesce(name, '') AS course_name,
    count(*) AS places, count(came) AS present, 100 * count(came) / count(*) AS attendance_percentage
FROM ${analytics/planned_sessions}
JOIN members USING (schedule_id)
LEFT JOIN visits USING (schedule_id, student_id, session_dt)
JOIN course_schedule s ON s.id = schedule_id
LEFT JOIN course c ON c.id = s.course_id
GROUP BY ALL
