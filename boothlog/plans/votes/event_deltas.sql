SELECT log_file_name, line_no, datetime, coalesce(phase, 'OTHER') AS operation_type,
       date_diff('second', lag(datetime) OVER (
           PARTITION BY log_file_name ORDER BY datetime NULLS FIRST, line_no), datetime)
           AS delta_time
FROM ${log_lines}
