SELECT * EXCLUDE (topic, partition_id, msg_offset, msg_key, msg_value, arrived_at, doc) FROM ${cdc/valid_changes}
