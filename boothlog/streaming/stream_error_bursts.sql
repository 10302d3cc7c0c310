SELECT log_file_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS errors, min(line_no) AS first_line
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, datetime) - to_minutes(unnest([0, 5])) AS window_start
    FROM ${log_lines}
    WHERE operation_label = 'ERRO' AND datetime IS NOT NULL
)
GROUP BY log_file_name, window_start
HAVING count(*) >= 5
