WITH usable AS (
    SELECT *, academic_year || '_S' || semester AS semester_id,
        EXISTS (FROM course_attendance a WHERE a.student_id = e.student_id AND a.schedule_id = e.schedule_id) AS came
    FROM enrollment e
    WHERE student_id IS NOT NULL AND semester IS NOT NULL AND regexp_full_match(academic_year, '[0-9]{4}/[0-9]{4}')
), intakes AS (
    SELECT student_id, first(semester_id ORDER BY academic_year, semester) AS cohort FROM usable GROUP BY ALL
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM intakes GROUP BY ALL
)
SELECT cohort, semester_id, cohort_size, count(DISTINCT student_id) AS enrolled,
    count(DISTINCT student_id) FILTER (came) AS attending,
    100 * count(DISTINCT student_id) / cohort_size AS retention_pct
FROM usable JOIN intakes USING (student_id) JOIN sizes USING (cohort)
GROUP BY cohort, semester_id, cohort_size
