-- Roster sizes and weekly attendees of "state", which the enclosing statement defines.
WITH members AS (
    SELECT DISTINCT schedule_id, student_id, coalesce(academic_year, '') || '_S' || coalesce(semester, 0) AS semester_id
    FROM state
    WHERE source_table = 'enrollment' AND student_id IS NOT NULL AND schedule_id IS NOT NULL
), rosters AS (
    SELECT schedule_id, semester_id, count(*) AS enrolled_count FROM members GROUP BY ALL
), seen AS (
    SELECT schedule_id, semester_id, strftime(attend_dt, '%U')::INT AS week_id, count(DISTINCT student_id) AS students
    FROM members JOIN state USING (schedule_id, student_id)
    WHERE source_table = 'course_attendance' AND attend_dt IS NOT NULL
    GROUP BY ALL
)
SELECT schedule_id, semester_id, week_id, enrolled_count, coalesce(students, 0) AS attended_count
FROM rosters LEFT JOIN seen USING (schedule_id, semester_id)
