WITH lines AS (SELECT * FROM ${log_lines})
SELECT log_file_name, e.line_no AS error_line, v.line_no AS vote_line,
       e.datetime AS error_at, v.datetime AS vote_at,
       date_diff('second', e.datetime, v.datetime) AS seconds_after
FROM (SELECT * FROM lines WHERE operation_label = 'ERRO') e
JOIN (SELECT * FROM lines WHERE real_step = 'DONE') v USING (log_file_name)
WHERE e.line_no <> v.line_no AND v.datetime BETWEEN e.datetime AND e.datetime + INTERVAL 5 MINUTE
