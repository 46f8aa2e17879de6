WITH state AS (
    SELECT * FROM ${plans/history_current_state} WHERE source_table <> 'course_attendance'
    UNION ALL BY NAME
    SELECT * FROM ${plans/stored_versions} WHERE source_table = 'course_attendance'
)
SELECT * FROM ${plans/weekly_report_of_state} WHERE week_id IS NOT NULL
