SELECT some_id, serial_no IS NOT NULL AS in_inventory, model_name, made_year,
       count(DISTINCT log_file_name) AS log_count, count(*) AS line_count,
       count(*) FILTER (operation_label = 'ALERTA') AS alerts,
       count(*) FILTER (operation_label = 'ERRO') AS errors,
       1000 * errors / line_count AS errors_per_1000,
       count(DISTINCT datetime::DATE) AS active_days
FROM ${log_lines} LEFT JOIN terminals ON serial_no = some_id
WHERE some_id IS NOT NULL
GROUP BY some_id, serial_no, model_name, made_year
