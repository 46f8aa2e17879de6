WITH first_run AS (
    WITH versions AS (SELECT * FROM ${plans/stored_versions} WHERE cdc_ts < TIMESTAMPTZ '2024-10-01 00:00:00+00')
    SELECT *, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS calculation_time FROM ${plans/weekly_report_of_versions}
), second_run AS (
    SELECT *, TIMESTAMPTZ '2024-12-10 00:00:00+00' AS calculation_time FROM ${plans/weekly_report}
)
SELECT * FROM (FROM first_run UNION ALL FROM second_run)
QUALIFY calculation_time = max(calculation_time) OVER (PARTITION BY semester_id, week_id, course_name)
