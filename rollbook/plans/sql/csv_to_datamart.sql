WITH state AS ${plans/csv_load}
SELECT * FROM ${plans/datamart_of_state}
