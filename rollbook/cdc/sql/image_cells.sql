-- One row per captured envelope, image ('row' or 'before') and declared column: its text, and whether it fits.
WITH captured AS (
    SELECT * FROM ${cdc/parsed_messages} WHERE verdict = 'envelope' AND listed
), images AS (
    SELECT *, 'row' AS side, image AS members FROM captured
    UNION ALL
    SELECT *, 'before', doc -> '$.before' FROM captured WHERE op = 'u'
), cells AS (
    SELECT *,
        coalesce(json_type(members -> column_name), 'NULL') AS written_as,
        members ->> column_name AS written,
        CASE WHEN written_as LIKE '%BIGINT' THEN try_cast(written AS BIGINT) END AS whole
    FROM images JOIN ${cdc/declared_columns} USING (source_table)
)
SELECT topic, partition_id, msg_offset, side, column_name, kind, written_as, written,
    CASE
        WHEN kind = 'text' THEN written
        WHEN kind <> 'date' THEN whole::VARCHAR
        WHEN whole BETWEEN -25567 AND 120529 THEN (DATE '1970-01-01' + whole::INT)::VARCHAR
    END AS content,
    coalesce(CASE
        WHEN written_as = 'NULL' THEN column_name <> 'id'
        WHEN kind = 'text' THEN written_as = 'VARCHAR'
        WHEN kind = 'number' THEN try_cast(whole AS INT) IS NOT NULL
        WHEN kind = 'date' THEN whole BETWEEN -25567 AND 120529
        ELSE whole IS NOT NULL
    END, false) AS fits
FROM cells
