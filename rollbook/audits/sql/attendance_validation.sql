SELECT a.*,
    CASE
        WHEN a.student_id IS NULL OR a.schedule_id IS NULL OR a.attend_dt IS NULL THEN 'incomplete'
        WHEN a.id > min(a.id) OVER (PARTITION BY a.student_id, a.schedule_id, a.attend_dt) THEN 'repeat'
        WHEN s.id IS NULL THEN 'unknown_schedule'
        WHEN (a.attend_dt BETWEEN s.start_dt AND s.end_dt) IS NOT TRUE THEN 'outside_dates'
        WHEN e.student_id IS NULL THEN 'not_enrolled'
        ELSE 'ok'
    END AS status
FROM course_attendance a
LEFT JOIN course_schedule s ON s.id = a.schedule_id
LEFT JOIN (SELECT DISTINCT student_id, schedule_id FROM enrollment) e
    ON e.student_id = a.student_id AND e.schedule_id = a.schedule_id
