SELECT * FROM (
    SELECT *, TIMESTAMPTZ '2024-12-10 00:00:00+00' AS calculation_time FROM ${plans/weekly_report}
    UNION ALL
    SELECT *, TIMESTAMPTZ '2025-05-05 00:00:00+00' FROM ${streaming/weekly_report_after_changes}
)
QUALIFY calculation_time = max(calculation_time) OVER (PARTITION BY semester_id, week_id, course_name)
