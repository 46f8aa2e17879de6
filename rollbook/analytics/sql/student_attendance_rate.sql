SELECT student_id, schedule_id, count(attend_dt) AS sessions_held, count(*) FILTER (came) AS sessions_attended,
    max(attend_dt) FILTER (came) AS last_seen,
    100 * count(*) FILTER (came) / nullif(count(attend_dt), 0) AS attendance_pct
FROM ${analytics/class_register}
GROUP BY ALL
