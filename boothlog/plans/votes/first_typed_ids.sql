SELECT log_file_name,
       (row_number() OVER (PARTITION BY log_file_name ORDER BY line_no))::INT AS rank_no,
       line_no, datetime, operation_label_2, operation_id
FROM ${log_lines}
WHERE step = 'TYPED'
QUALIFY rank_no <= 10
