SELECT operation_label_2, operation_label,
       regexp_replace(operation, '[0-9]+', '#', 'g') AS message_template,
       count(*) AS line_count, count(DISTINCT log_file_name) AS log_count,
       min(datetime) AS first_at, max(datetime) AS last_at
FROM ${log_lines}
WHERE operation IS NOT NULL
GROUP BY ALL
