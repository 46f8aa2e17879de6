-- The columns of each source table, with their place and kind.
SELECT * FROM (VALUES
    ('course', 1, 'id', 'id'), ('course', 2, 'name', 'text'),
    ('schedule', 1, 'id', 'id'), ('schedule', 2, 'course_id', 'id'), ('schedule', 3, 'lecturer_id', 'id'),
    ('schedule', 4, 'start_dt', 'date'), ('schedule', 5, 'end_dt', 'date'), ('schedule', 6, 'course_days', 'text'),
    ('enrollment', 1, 'id', 'id'), ('enrollment', 2, 'student_id', 'id'), ('enrollment', 3, 'schedule_id', 'id'),
    ('enrollment', 4, 'academic_year', 'text'), ('enrollment', 5, 'semester', 'number'),
    ('enrollment', 6, 'enroll_dt', 'date'),
    ('course_attendance', 1, 'id', 'id'), ('course_attendance', 2, 'student_id', 'id'),
    ('course_attendance', 3, 'schedule_id', 'id'), ('course_attendance', 4, 'attend_dt', 'date')
) AS declared(source_table, place, column_name, kind)
