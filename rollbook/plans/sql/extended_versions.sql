-- The four histories together with the valid changes among the messages.
SELECT * FROM ${plans/stored_versions}
UNION ALL BY NAME
SELECT * EXCLUDE (msg_offset, msg_key, msg_value, arrived_at, doc) FROM ${cdc/valid_changes}
