SELECT log_file_name, max(line_no) AS last_line_no,
       last(datetime ORDER BY line_no) AS last_at,
       last(operation ORDER BY line_no) AS last_operation,
       last(operation = 'Alimentação pela bateria' ORDER BY line_no)
           FILTER (operation IN ('Alimentação pela bateria', 'Alimentação pela rede')) AS on_battery
FROM terminal_log
GROUP BY log_file_name
