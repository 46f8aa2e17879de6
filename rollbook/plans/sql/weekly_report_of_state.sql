-- The weekly report of "state", which the enclosing statement defines.
SELECT semester_id, week_id, coalesce(c.name, '') AS course_name,
    sum(attended_count) / sum(enrolled_count) * 100 AS attendance_pct
FROM ${plans/roster_weeks_of_state} w
JOIN state s ON s.source_table = 'schedule' AND s.id = w.schedule_id
JOIN state c ON c.source_table = 'course' AND c.id = s.course_id
GROUP BY ALL
