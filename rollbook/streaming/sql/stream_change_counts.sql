SELECT source_table, timezone('UTC', date_trunc('hour', timezone('UTC', cdc_ts))) AS hour_start,
    count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads
FROM ${cdc/valid_changes}
GROUP BY ALL
