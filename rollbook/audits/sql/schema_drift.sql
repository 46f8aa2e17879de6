WITH captured AS (
    SELECT * FROM ${cdc/parsed_messages} WHERE verdict = 'envelope' AND listed
), known AS ${cdc/declared_columns}, seen AS (
    SELECT source_table, ts_ms, m.key AS member,
        CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type
    FROM captured, LATERAL json_each(image) m
    UNION ALL
    SELECT source_table, ts_ms, column_name, 'absent'
    FROM captured JOIN known USING (source_table)
    WHERE NOT list_contains(json_keys(image), column_name)
)
SELECT s.source_table, member, json_type, column_name IS NOT NULL AS declared, count(*) AS messages,
    make_timestamptz(min(ts_ms) * 1000) AS first_seen, make_timestamptz(max(ts_ms) * 1000) AS last_seen
FROM seen s LEFT JOIN known k ON k.source_table = s.source_table AND k.column_name = s.member
GROUP BY ALL
