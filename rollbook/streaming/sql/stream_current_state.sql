WITH versions AS ${cdc/valid_changes}
SELECT source_table, id::BIGINT AS id, name, course_id::BIGINT AS course_id, lecturer_id::BIGINT AS lecturer_id,
    start_dt, end_dt, course_days, student_id::BIGINT AS student_id, schedule_id::BIGINT AS schedule_id,
    academic_year, semester, enroll_dt, attend_dt, cdc_ts
FROM ${plans/current_of_versions}
