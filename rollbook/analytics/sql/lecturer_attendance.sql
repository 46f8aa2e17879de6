WITH teaching AS (
    SELECT lecturer_id, count(DISTINCT id) AS schedules, count(attend_dt) AS sessions_held
    FROM course_schedule LEFT JOIN ${analytics/held_sessions} ON schedule_id = id
    GROUP BY ALL
), turnout AS (
    SELECT lecturer_id, count(DISTINCT student_id) AS students, count(attend_dt) AS places,
        count(*) FILTER (came) AS present
    FROM course_schedule LEFT JOIN ${analytics/class_register} ON schedule_id = id
    GROUP BY ALL
)
SELECT a.lecturer_id, schedules, students, sessions_held, places, present,
    100 * present / nullif(places, 0) AS attendance_pct
FROM teaching a JOIN turnout b ON a.lecturer_id IS NOT DISTINCT FROM b.lecturer_id
