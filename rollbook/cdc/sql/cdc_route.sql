SELECT topic, partition_id, msg_offset,
    regexp_replace(topic, '(?s)^(.*).school_data.(.*)$', '\2') AS routed_topic, msg_key, msg_value
FROM change_messages
