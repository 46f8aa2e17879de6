-- Every enrolled student at every held session, present or not. Without a held session, one row with no date.
SELECT *, visits.student_id IS NOT NULL AS came
FROM (SELECT DISTINCT student_id, schedule_id FROM enrollment WHERE student_id IS NOT NULL AND schedule_id IS NOT NULL)
LEFT JOIN ${analytics/held_sessions} USING (schedule_id)
LEFT JOIN (SELECT DISTINCT student_id, schedule_id, attend_dt FROM course_attendance) visits
    USING (student_id, schedule_id, attend_dt)
