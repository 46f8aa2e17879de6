WITH records AS (
    SELECT try_cast(try(decode(msg_value)) AS JSON) AS doc, msg_offset AS cdc_seq FROM flat_schedule_messages
)
SELECT * FROM ${streaming/schedule_versions_of_records}
