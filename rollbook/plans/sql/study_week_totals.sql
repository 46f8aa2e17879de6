-- Attendees and places per semester, study week and course name.
SELECT semester_id AS semester, week_number AS week_id, name AS course_name,
    sum(student_attending) AS present, sum(total_student) AS places
FROM ${plans/attendance_fact} JOIN ${plans/study_week_calendar} USING (schedule_id, attend_dt)
GROUP BY ALL
