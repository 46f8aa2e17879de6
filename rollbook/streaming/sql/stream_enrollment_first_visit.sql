WITH created AS (
    SELECT * FROM ${cdc/valid_changes} WHERE op = 'c' AND student_id IS NOT NULL AND schedule_id IS NOT NULL
)
SELECT e.id::BIGINT AS enrollment_id, e.student_id::BIGINT AS student_id, e.schedule_id::BIGINT AS schedule_id,
    e.cdc_ts AS enrolled_at, min(v.cdc_ts) AS first_visit_at
FROM created e
LEFT JOIN created v ON v.source_table = 'course_attendance' AND v.student_id = e.student_id
    AND v.schedule_id = e.schedule_id AND v.cdc_ts BETWEEN e.cdc_ts AND e.cdc_ts + INTERVAL 1440 HOURS
WHERE e.source_table = 'enrollment'
GROUP BY ALL
