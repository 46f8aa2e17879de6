-- The figures that differ between the reports "earlier" and "later", which the enclosing statement defines.
WITH compared AS (
    SELECT semester_id, week_id, course_name, max(old_pct) AS old_pct, max(new_pct) AS new_pct
    FROM (
        SELECT * RENAME (attendance_pct AS old_pct) FROM earlier
        UNION ALL BY NAME
        SELECT * RENAME (attendance_pct AS new_pct) FROM later
    )
    GROUP BY ALL
)
SELECT semester_id, week_id, course_name,
    CASE WHEN old_pct IS NULL THEN 'added' WHEN new_pct IS NULL THEN 'removed' ELSE 'revised' END AS action,
    old_pct, new_pct
FROM compared
WHERE (abs(new_pct - old_pct) <= 1e-9) IS NOT TRUE
