-- The four histories together. Stored versions have no topic.
SELECT *, NULL::VARCHAR AS topic, NULL::INT AS partition_id FROM (
    SELECT * REPLACE ('course' AS source_table) FROM course_history
    UNION ALL BY NAME SELECT * REPLACE ('schedule' AS source_table) FROM schedule_history
    UNION ALL BY NAME SELECT * REPLACE ('enrollment' AS source_table) FROM enrollment_history
    UNION ALL BY NAME SELECT * REPLACE ('course_attendance' AS source_table) FROM attendance_history
)
