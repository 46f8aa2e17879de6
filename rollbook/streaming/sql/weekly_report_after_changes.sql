-- The weekly report of the histories extended by the change messages.
WITH versions AS ${plans/extended_versions}
SELECT * FROM ${plans/weekly_report_of_versions}
