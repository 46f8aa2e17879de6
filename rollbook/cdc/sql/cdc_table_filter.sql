SELECT topic, partition_id, msg_offset, source_table, msg_key, msg_value FROM ${cdc/parsed_messages} WHERE listed
UNION ALL
SELECT topic, partition_id, msg_offset, split_part(topic, '.', -1), msg_key, msg_value
FROM change_messages
WHERE msg_value IS NULL AND regexp_matches(topic, '\.school_data\.(course|schedule|enrollment|course_attendance)$')
