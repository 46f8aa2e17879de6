SELECT 'cdc_source_combined' AS out_topic, topic, partition_id, msg_offset, msg_key, msg_value
FROM change_messages
WHERE topic IN (SELECT 'campus1_raw.school_data.' || source_table FROM ${cdc/declared_columns})
