WITH earlier AS ${plans/weekly_report_as_written}, later AS ${plans/weekly_report}
SELECT * FROM ${plans/moves_of_reports}
