WITH records AS (
    SELECT json_merge_patch(image, json_object('op', op, 'cdc_ts', ts_ms, 'source_table', source_table)) AS doc,
        msg_offset AS cdc_seq
    FROM ${cdc/parsed_messages}
    WHERE topic = 'campus1_raw.school_data.schedule' AND verdict = 'envelope' AND source_table = 'schedule'
)
SELECT * FROM ${streaming/schedule_versions_of_records}
