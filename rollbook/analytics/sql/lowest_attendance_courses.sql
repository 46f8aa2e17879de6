WITH courses AS (
    SELECT semester_id AS semester, name AS course_name, sum(total_student)::BIGINT AS places,
        100 * sum(student_attending) / sum(total_student) AS attendance_percentage
    FROM ${plans/attendance_fact}
    WHERE total_student > 0 AND name <> ''
    GROUP BY ALL
)
SELECT semester,
    (row_number() OVER (PARTITION BY semester ORDER BY attendance_percentage, places DESC, course_name))::INT
        AS rank_no,
    course_name, places, attendance_percentage
FROM courses
QUALIFY rank_no <= 10
