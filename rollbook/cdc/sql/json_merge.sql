WITH usable AS (
    SELECT * FROM ${cdc/parsed_messages} WHERE doc IS NOT NULL AND (msg_key IS NULL OR key_json IS NOT NULL)
), objects AS (
    SELECT topic, partition_id, msg_offset, 'key' AS origin, key_json AS members FROM usable
    UNION ALL
    SELECT topic, partition_id, msg_offset, 'value', doc FROM usable
)
SELECT topic, partition_id, msg_offset, m.key AS member, origin,
    CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(m.type) END AS json_type,
    CASE WHEN m.type IN ('VARCHAR', 'BOOLEAN') THEN m.value ->> '$'
        WHEN m.type LIKE '%BIGINT' THEN try_cast(m.value ->> '$' AS BIGINT)::VARCHAR END AS scalar_text
FROM objects, LATERAL json_each(members) m
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, m.key ORDER BY origin DESC, m.id DESC) = 1
