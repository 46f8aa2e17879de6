WITH takes AS (
    SELECT DISTINCT coalesce(academic_year, '') || '_S' || coalesce(semester, 0) AS semester_id, student_id, course_id
    FROM enrollment e JOIN course_schedule s ON s.id = e.schedule_id
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY semester_id, course_id) AS students FROM takes
)
SELECT semester_id, a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students,
    a.students AS students_a, b.students AS students_b
FROM sized a JOIN sized b USING (semester_id, student_id)
WHERE a.course_id < b.course_id
GROUP BY ALL
