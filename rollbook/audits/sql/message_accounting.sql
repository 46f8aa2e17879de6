SELECT m.topic, timezone('UTC', m.arrived_at)::DATE AS arrival_dt,
    CASE
        WHEN verdict <> 'envelope' THEN verdict
        WHEN valid THEN 'change'
        WHEN NOT valid THEN 'bad_row'
        ELSE 'not_captured'
    END AS outcome,
    count(*) AS messages
FROM ${cdc/parsed_messages} m LEFT JOIN ${cdc/captured_changes} USING (topic, partition_id, msg_offset)
GROUP BY ALL
