WITH versions AS ${plans/stored_versions}
SELECT source_table, id, name, course_id, lecturer_id, start_dt, end_dt, course_days, student_id, schedule_id,
    academic_year, semester, enroll_dt, attend_dt, op, cdc_ts, cdc_seq
FROM ${plans/current_of_versions}
