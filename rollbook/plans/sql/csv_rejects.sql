SELECT file_name, line_no, source_table, verdict AS reason, line_text
FROM ${plans/judged_csv_lines}
WHERE verdict NOT IN ('skipped', 'loaded')
