SELECT DISTINCT msg_value, source_table, id::BIGINT AS id, op, cdc_ts FROM ${cdc/valid_changes}
