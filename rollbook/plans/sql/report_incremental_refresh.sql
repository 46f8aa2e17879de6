WITH earlier AS (
    WITH versions AS (SELECT * FROM ${plans/stored_versions} WHERE cdc_ts < TIMESTAMPTZ '2024-12-01 00:00:00+00')
    SELECT * FROM ${plans/weekly_report_of_versions}
), later AS ${plans/weekly_report}
SELECT * FROM ${plans/moves_of_reports}
