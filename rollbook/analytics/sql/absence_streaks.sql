WITH register AS (
    SELECT *, count(*) FILTER (came) OVER (PARTITION BY student_id, schedule_id ORDER BY attend_dt) AS visits_so_far
    FROM ${analytics/class_register}
)
SELECT student_id, schedule_id, min(attend_dt) AS first_missed, max(attend_dt) AS last_missed,
    count(*) AS sessions_missed, bool_or(session_no = sessions_held) AS ongoing
FROM register
WHERE NOT came
GROUP BY student_id, schedule_id, visits_so_far
HAVING count(*) >= 3
