-- The current rows of "versions", which the enclosing statement defines.
SELECT * FROM (
    SELECT DISTINCT ON (source_table, id) * FROM versions
    ORDER BY source_table, id, cdc_ts DESC, cdc_seq DESC, topic DESC NULLS FIRST, partition_id DESC
)
WHERE op <> 'd'
