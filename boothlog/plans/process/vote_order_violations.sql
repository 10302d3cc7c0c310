SELECT log_file_name, line_no, vote_no, datetime, step,
       lag(step) OVER (PARTITION BY log_file_name, vote_no ORDER BY line_no) AS previous_step
FROM ${segment_in_file_order}
QUALIFY step <> 'AWAIT' AND concat(previous_step, '>', step) NOT IN (
    'AWAIT>TYPED', 'TYPED>ATTEMPT1', 'ATTEMPT1>ATTEMPT2', 'ATTEMPT2>ATTEMPT3', 'ATTEMPT3>ATTEMPT4',
    'ATTEMPT4>MANUAL', 'TYPED>ENABLED', 'ATTEMPT1>ENABLED', 'ATTEMPT2>ENABLED', 'ATTEMPT3>ENABLED',
    'ATTEMPT4>ENABLED', 'MANUAL>ENABLED', 'ENABLED>DONE')
