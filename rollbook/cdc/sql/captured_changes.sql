-- Every captured envelope with the values of its row image, and whether it is a valid change.
WITH images AS (
    SELECT topic, partition_id, msg_offset, bool_and(fits) AS valid, map(list(column_name), list(content)) AS cell
    FROM ${cdc/image_cells}
    WHERE side = 'row'
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, msg_key, msg_value, arrived_at, doc, valid,
    source_table, cell['id'] AS id, cell['name'] AS name, cell['course_id'] AS course_id,
    cell['lecturer_id'] AS lecturer_id, cell['start_dt']::DATE AS start_dt, cell['end_dt']::DATE AS end_dt,
    cell['course_days'] AS course_days, cell['student_id'] AS student_id, cell['schedule_id'] AS schedule_id,
    cell['academic_year'] AS academic_year, try_cast(cell['semester'] AS INT) AS semester,
    cell['enroll_dt']::DATE AS enroll_dt, cell['attend_dt']::DATE AS attend_dt,
    op, make_timestamptz(ts_ms * 1000) AS cdc_ts, msg_offset AS cdc_seq
FROM ${cdc/parsed_messages} JOIN images USING (topic, partition_id, msg_offset)
