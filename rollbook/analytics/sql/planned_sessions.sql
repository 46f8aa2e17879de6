WITH days AS (
    SELECT id AS schedule_id, course_days, start_dt + unnest(range(end_dt - start_dt + 1))::INT AS session_dt
    FROM course_schedule
)
SELECT schedule_id, session_dt, (row_number() OVER (PARTITION BY schedule_id ORDER BY session_dt))::INT AS session_no,
    (dayofweek(session_dt) + 1)::INT AS day_no,
    (SELECT count(DISTINCT student_id) FROM course_attendance a
        WHERE a.schedule_id = d.schedule_id AND a.attend_dt = d.session_dt) AS attendees
FROM days d
WHERE list_contains([trim(item, ' ') FOR item IN string_split(course_days, ',')], (dayofweek(session_dt) + 1)::VARCHAR)
