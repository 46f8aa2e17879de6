SELECT topic, partition_id, msg_offset, verdict AS reason, msg_key, msg_value
FROM ${cdc/parsed_messages}
WHERE verdict NOT IN ('tombstone', 'envelope')
UNION ALL
SELECT topic, partition_id, msg_offset, 'bad_row', msg_key, msg_value FROM ${cdc/captured_changes} WHERE NOT valid
