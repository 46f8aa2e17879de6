-- The four source tables together, with ids as text.
SELECT source_table, id::VARCHAR AS id, name, course_id::VARCHAR AS course_id, lecturer_id::VARCHAR AS lecturer_id,
    start_dt, end_dt, course_days, student_id::VARCHAR AS student_id, schedule_id::VARCHAR AS schedule_id,
    academic_year, semester, enroll_dt, attend_dt
FROM (
    SELECT 'course' AS source_table, * FROM course
    UNION ALL BY NAME SELECT 'schedule' AS source_table, * FROM course_schedule
    UNION ALL BY NAME SELECT 'enrollment' AS source_table, * FROM enrollment
    UNION ALL BY NAME SELECT 'course_attendance' AS source_table, * FROM course_attendance
)
