SELECT semester, week_id, course_name, 100 * present / nullif(places, 0) AS attendance_percentage
FROM ${plans/study_week_totals}
