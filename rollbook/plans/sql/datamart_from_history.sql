WITH state AS ${plans/history_current_state}
SELECT * FROM ${plans/datamart_of_state}
