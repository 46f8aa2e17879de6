-- The valid changes, with ids as text.
SELECT * EXCLUDE (valid) FROM ${cdc/captured_changes} WHERE valid
