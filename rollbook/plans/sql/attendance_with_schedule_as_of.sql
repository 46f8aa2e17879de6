SELECT DISTINCT ON (a.id) a.id, a.student_id, a.schedule_id, a.attend_dt,
    if(s.op <> 'd', s.course_id, NULL) AS course_id, if(s.op <> 'd', s.lecturer_id, NULL) AS lecturer_id,
    if(s.op <> 'd', s.cdc_ts, NULL) AS schedule_ts
FROM ${plans/history_current_state} a
LEFT JOIN (SELECT *, timezone('UTC', cdc_ts)::DATE AS change_dt FROM schedule_history) s
    ON s.id = a.schedule_id AND s.change_dt <= a.attend_dt
WHERE a.source_table = 'course_attendance'
ORDER BY a.id, s.cdc_ts DESC, s.cdc_seq DESC
