WITH versions AS ${plans/extended_versions}, compared AS (
    SELECT source_table, id, h.op IS NOT NULL AS in_history, s.id IS NOT NULL AS in_source, concat_ws(',',
        if(h.name IS DISTINCT FROM s.name, 'name', NULL),
        if(h.course_id IS DISTINCT FROM s.course_id, 'course_id', NULL),
        if(h.lecturer_id IS DISTINCT FROM s.lecturer_id, 'lecturer_id', NULL),
        if(h.start_dt IS DISTINCT FROM s.start_dt, 'start_dt', NULL),
        if(h.end_dt IS DISTINCT FROM s.end_dt, 'end_dt', NULL),
        if(h.course_days IS DISTINCT FROM s.course_days, 'course_days', NULL),
        if(h.student_id IS DISTINCT FROM s.student_id, 'student_id', NULL),
        if(h.schedule_id IS DISTINCT FROM s.schedule_id, 'schedule_id', NULL),
        if(h.academic_year IS DISTINCT FROM s.academic_year, 'academic_year', NULL),
        if(h.semester IS DISTINCT FROM s.semester, 'semester', NULL),
        if(h.enroll_dt IS DISTINCT FROM s.enroll_dt, 'enroll_dt', NULL),
        if(h.attend_dt IS DISTINCT FROM s.attend_dt, 'attend_dt', NULL)) AS unequal
    FROM ${plans/current_of_versions} h FULL JOIN ${plans/source_rows} s USING (source_table, id)
)
SELECT source_table, id,
    CASE WHEN NOT in_history THEN 'only_in_source' WHEN NOT in_source THEN 'only_in_history' ELSE 'differs' END
        AS status,
    if(in_history AND in_source, unequal, NULL) AS differing_columns
FROM compared
WHERE NOT in_history OR NOT in_source OR unequal <> ''
