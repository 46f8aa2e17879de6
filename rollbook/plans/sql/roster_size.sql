SELECT schedule_id, coalesce(semester, 0) AS semester_id, count(DISTINCT student_id) AS total_student
FROM enrollment
WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL
GROUP BY ALL
