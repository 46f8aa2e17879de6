WITH known AS (
    SELECT DISTINCT ON (id) * FROM attendance_history ORDER BY id, cdc_ts DESC, cdc_seq DESC
), incoming AS (
    SELECT DISTINCT ON (id) * FROM ${cdc/valid_changes}
    WHERE source_table = 'course_attendance'
    ORDER BY id, cdc_ts DESC, cdc_seq DESC, topic DESC, partition_id DESC
), merged AS (
    SELECT id, coalesce(k.op <> 'd', false) AS was_there,
        i.op IS NOT NULL AND (k.op IS NULL OR (i.cdc_ts, i.cdc_seq) > (k.cdc_ts, k.cdc_seq)) AS applied,
        if(applied, i.op, k.op) <> 'd' AS is_there,
        if(applied, i.student_id, k.student_id) AS student_id, if(applied, i.schedule_id, k.schedule_id) AS schedule_id,
        if(applied, i.attend_dt, k.attend_dt) AS attend_dt
    FROM known k FULL JOIN incoming i USING (id)
)
SELECT id,
    CASE WHEN NOT was_there THEN 'inserted' WHEN NOT is_there THEN 'deleted' WHEN applied THEN 'updated' ELSE 'kept' END
        AS action,
    if(is_there, student_id, NULL) AS student_id, if(is_there, schedule_id, NULL) AS schedule_id,
    if(is_there, attend_dt, NULL) AS attend_dt
FROM merged
WHERE was_there OR is_there
