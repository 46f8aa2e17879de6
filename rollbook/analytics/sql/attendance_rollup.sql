SELECT ['semester_course', 'semester', 'course', 'all'][grouping(semester_id, name) + 1] AS grain,
    semester_id AS semester, name AS course_name, count(*) AS fact_rows, sum(student_attending)::BIGINT AS present,
    sum(total_student)::BIGINT AS places,
    100 * sum(student_attending) / nullif(sum(total_student), 0) AS attendance_percentage
FROM ${plans/attendance_fact}
GROUP BY CUBE (semester_id, name)
HAVING count(*) > 0
