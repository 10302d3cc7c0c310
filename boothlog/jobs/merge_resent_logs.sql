SELECT log_file_name,
       CASE WHEN NOT is_delivered THEN 'kept'
            WHEN stored_rows IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       coalesce(stored_rows, 0) AS rows_before, count(*) AS rows_after,
       min(datetime) AS first_at, max(datetime) AS last_at
FROM ${merged_log}
LEFT JOIN (SELECT log_file_name, count(*) AS stored_rows FROM terminal_log GROUP BY ALL)
    USING (log_file_name)
GROUP BY ALL
