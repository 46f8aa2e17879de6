-- The history rows for the flat JSON objects in "records", which the enclosing statement defines.
WITH well_typed AS (
    SELECT doc, cdc_seq, try_cast(doc ->> 'cdc_ts' AS BIGINT) AS millis,
        try_cast(doc ->> 'start_dt' AS BIGINT) AS start_day, try_cast(doc ->> 'end_dt' AS BIGINT) AS end_day
    FROM records
    WHERE (doc ->> 'id') IS NOT NULL AND json_type(doc, '$.op') = 'VARCHAR'
        AND list_bool_and([
            (doc ->> m) IS NULL OR (json_type(doc, m) LIKE '%BIGINT' AND try_cast(doc ->> m AS BIGINT) IS NOT NULL)
            FOR m IN ['id', 'course_id', 'lecturer_id', 'start_dt', 'end_dt', 'cdc_ts']
        ])
        AND list_bool_and([
            (doc ->> m) IS NULL OR json_type(doc, m) = 'VARCHAR' FOR m IN ['course_days', 'source_table']
        ])
)
SELECT doc ->> 'id' AS id, doc ->> 'course_id' AS course_id, doc ->> 'lecturer_id' AS lecturer_id,
    DATE '1970-01-01' + start_day::INT AS start_dt, DATE '1970-01-01' + end_day::INT AS end_dt,
    doc ->> 'course_days' AS course_days, doc ->> 'op' AS op, make_timestamptz(millis * 1000) AS cdc_ts,
    doc ->> 'source_table' AS source_table, cdc_seq
FROM well_typed
WHERE millis BETWEEN -2208988800000 AND 10413791999999
    AND coalesce(start_day, 0) BETWEEN -25567 AND 120529 AND coalesce(end_day, 0) BETWEEN -25567 AND 120529
