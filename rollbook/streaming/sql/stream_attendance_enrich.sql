WITH check_ins AS (
    SELECT topic, partition_id, msg_offset, id::BIGINT AS id, student_id::BIGINT AS student_id,
        schedule_id::BIGINT AS schedule_id, attend_dt
    FROM ${cdc/valid_changes}
    WHERE source_table = 'course_attendance' AND op = 'c'
)
SELECT a.*, s.lecturer_id, c.name AS course_name,
    EXISTS (FROM enrollment e WHERE e.student_id = a.student_id AND e.schedule_id = a.schedule_id) AS enrolled,
    coalesce(a.attend_dt BETWEEN s.start_dt AND s.end_dt, false) AS within_dates
FROM check_ins a LEFT JOIN course_schedule s ON s.id = a.schedule_id LEFT JOIN course c ON c.id = s.course_id
