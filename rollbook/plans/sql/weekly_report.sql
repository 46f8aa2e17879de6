WITH versions AS ${plans/stored_versions}
SELECT * FROM ${plans/weekly_report_of_versions}
