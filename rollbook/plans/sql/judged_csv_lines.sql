-- Every CSV line with its verdict ('skipped', 'loaded' or why it is rejected) and its values by column name.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM csv_lines
), split AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields FROM lines
), layouts AS (
    SELECT source_table, count(*) AS width, string_agg(upper(column_name), ',' ORDER BY place) AS heading
    FROM ${cdc/declared_columns}
    GROUP BY ALL
), cells AS (
    SELECT file_name, line_no, column_name, kind,
        nullif(if(fields[place] LIKE '"%', replace(fields[place][2:-2], '""', '"'), fields[place]), '') AS written,
        CASE
            WHEN kind = 'text' THEN written
            WHEN kind = 'id' AND regexp_full_match(written, '[0-9]+') THEN try_cast(written AS BIGINT)::VARCHAR
            WHEN kind = 'number' AND regexp_full_match(written, '[0-9]+') THEN try_cast(written AS INT)::VARCHAR
            WHEN kind = 'date' AND regexp_full_match(written, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') THEN try_strptime(
                written[:7] || if(written[8:] >= '70', '19', '20') || written[8:], '%d-%b-%Y')::DATE::VARCHAR
        END AS content
    FROM split JOIN ${cdc/declared_columns} USING (source_table)
), records AS (
    SELECT file_name, line_no, map(list(column_name), list(content)) AS cell,
        bool_or(written IS NOT NULL AND content IS NULL AND kind <> 'date') AS bad_number,
        bool_or(written IS NOT NULL AND content IS NULL AND kind = 'date') AS bad_date
    FROM cells
    GROUP BY ALL
)
SELECT file_name, line_no, source_table, line_text, cell,
    CASE
        WHEN line_no = 1 OR line = '' OR line = heading THEN 'skipped'
        WHEN width IS NULL THEN 'unknown_table'
        WHEN array_to_string(fields, ',') <> line THEN 'bad_quoting'
        WHEN len(fields) <> width THEN 'field_count'
        WHEN bad_number THEN 'bad_number'
        WHEN bad_date THEN 'bad_date'
        ELSE 'loaded'
    END AS verdict
FROM split LEFT JOIN layouts USING (source_table) LEFT JOIN records USING (file_name, line_no)
