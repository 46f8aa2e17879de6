SELECT source_table, cell['id']::BIGINT AS id, cell['name'] AS name, cell['course_id']::BIGINT AS course_id,
    cell['lecturer_id']::BIGINT AS lecturer_id, cell['start_dt']::DATE AS start_dt, cell['end_dt']::DATE AS end_dt,
    cell['course_days'] AS course_days, cell['student_id']::BIGINT AS student_id,
    cell['schedule_id']::BIGINT AS schedule_id, cell['academic_year'] AS academic_year,
    cell['semester']::INT AS semester, cell['enroll_dt']::DATE AS enroll_dt, cell['attend_dt']::DATE AS attend_dt
FROM ${plans/judged_csv_lines}
WHERE verdict = 'loaded'
