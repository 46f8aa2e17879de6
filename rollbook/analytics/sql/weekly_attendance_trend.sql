WITH weeks AS ${plans/study_week_totals}
SELECT w.semester, w.week_id, w.course_name, 100 * w.present / nullif(w.places, 0) AS attendance_percentage,
    max(100 * e.present / nullif(e.places, 0)) FILTER (e.week_id = w.week_id - 1) AS previous_percentage,
    100 * sum(e.present) / nullif(sum(e.places), 0) AS to_date_percentage
FROM weeks w JOIN weeks e ON e.semester = w.semester AND e.course_name = w.course_name AND e.week_id <= w.week_id
GROUP BY ALL
