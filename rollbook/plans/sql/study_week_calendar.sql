SELECT *, (dense_rank() OVER (PARTITION BY schedule_id ORDER BY month_start, calendar_week))::INT AS week_number
FROM (
    SELECT DISTINCT schedule_id, attend_dt,
        date_trunc('month', attend_dt)::DATE AS month_start, strftime(attend_dt, '%U')::INT AS calendar_week
    FROM course_attendance
    WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL AND attend_dt IS NOT NULL
)
