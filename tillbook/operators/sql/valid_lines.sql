-- The stored sales lines that are not anomalies.
SELECT * FROM ${all_lines} WHERE is_valid
