WITH versions AS (SELECT * FROM ${plans/stored_versions} WHERE cdc_ts <= TIMESTAMPTZ '2024-02-01 00:00:00+00')
SELECT id, student_id, schedule_id, academic_year, semester, enroll_dt, cdc_ts
FROM ${plans/current_of_versions}
WHERE source_table = 'enrollment'
