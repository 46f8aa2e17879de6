-- Every message with its key and value as JSON objects, where they are, and the parts of its envelope.
WITH texts AS (
    SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text FROM change_messages
), objects AS (
    SELECT *,
        CASE WHEN json_type(try_cast(key_text AS JSON)) = 'OBJECT' THEN try_cast(key_text AS JSON) END AS key_json,
        CASE WHEN json_type(try_cast(value_text AS JSON)) = 'OBJECT' THEN try_cast(value_text AS JSON) END AS doc
    FROM texts
), parts AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.op') = 'VARCHAR' THEN doc ->> '$.op' END AS op,
        CASE WHEN json_type(doc, '$.ts_ms') LIKE '%BIGINT' THEN try_cast(doc ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
        CASE WHEN json_type(doc, '$.source.schema') = 'VARCHAR' THEN doc ->> '$.source.schema' END AS source_schema,
        CASE WHEN json_type(doc, '$.source.table') = 'VARCHAR' THEN doc ->> '$.source.table' END AS source_table,
        CASE WHEN (doc ->> '$.op') = 'd' THEN doc -> '$.before' ELSE doc -> '$.after' END AS image
    FROM objects
)
SELECT *,
    source_schema = 'school_data'
        AND source_table IN ('course', 'schedule', 'enrollment', 'course_attendance') AS listed,
    CASE
        WHEN msg_value IS NULL THEN 'tombstone'
        WHEN value_text IS NULL OR (msg_key IS NOT NULL AND key_text IS NULL) THEN 'bad_utf8'
        WHEN doc IS NULL OR (msg_key IS NOT NULL AND key_json IS NULL) THEN 'bad_json'
        WHEN (op IN ('c', 'u', 'd', 'r') AND ts_ms BETWEEN -2208988800000 AND 10413791999999
            AND source_table IS NOT NULL) IS NOT TRUE THEN 'bad_envelope'
        WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_row'
        ELSE 'envelope'
    END AS verdict
FROM parts
