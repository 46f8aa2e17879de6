-- The weekly report of "versions", which the enclosing statement defines.
WITH state AS ${plans/current_of_versions}
SELECT * FROM ${plans/weekly_report_of_state}
