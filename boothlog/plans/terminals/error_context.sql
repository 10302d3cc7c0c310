WITH steps AS (SELECT * FROM ${segment_in_file_order})
SELECT e.log_file_name, e.line_no, e.datetime, e.operation, p.step AS previous_step,
       n.line_no AS next_done_line,
       date_diff('second', e.datetime, n.datetime) AS seconds_to_next_vote
FROM (SELECT * FROM ${log_lines} WHERE operation_label = 'ERRO') e
ASOF LEFT JOIN steps p ON p.log_file_name = e.log_file_name AND e.line_no > p.line_no
ASOF LEFT JOIN (SELECT * FROM steps WHERE step = 'DONE') n
    ON n.log_file_name = e.log_file_name AND e.line_no < n.line_no
