WITH marked AS (
    SELECT *,
        msg_offset > min(msg_offset) OVER (PARTITION BY topic, partition_id, msg_key, msg_value) AS seen_before,
        max(ts_ms) FILTER (verdict = 'envelope') OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS latest
    FROM ${cdc/parsed_messages}
)
SELECT topic, partition_id, count(*) AS messages, count(*) - count(msg_value) AS tombstones,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(msg_value) FILTER (seen_before) AS replays,
    count(*) FILTER (verdict = 'envelope' AND ts_ms < latest) AS out_of_order
FROM marked
GROUP BY ALL
