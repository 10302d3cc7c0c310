-- The loaded logs after the delivery has replaced or added its files.
WITH delivered AS MATERIALIZED ${convert_logs}
SELECT *, true AS is_delivered FROM delivered
UNION ALL BY NAME
SELECT *, false AS is_delivered FROM terminal_log ANTI JOIN delivered USING (log_file_name)
