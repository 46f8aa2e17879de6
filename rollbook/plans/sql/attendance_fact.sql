SELECT DISTINCT a.attend_dt, a.schedule_id, a.student_attending, coalesce(c.name, '') AS name,
    coalesce(r.semester_id, 0) AS semester_id, coalesce(r.total_student, 0) AS total_student
FROM ${plans/daily_attendees} a
LEFT JOIN course_schedule s ON s.id = a.schedule_id AND a.attend_dt BETWEEN s.start_dt AND s.end_dt
LEFT JOIN course c ON c.id = s.course_id
LEFT JOIN ${plans/roster_size} r ON r.schedule_id = s.id
