SELECT *, bool_or(step = 'DONE') OVER (PARTITION BY log_file_name, vote_no) AS closed
FROM (
    SELECT log_file_name, line_no, datetime, step,
           count(*) FILTER (step = 'DONE') OVER (
               PARTITION BY log_file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vote_no
    FROM ${log_lines}
    WHERE real_step IS NOT NULL
)
