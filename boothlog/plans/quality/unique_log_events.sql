SELECT *, count(*) OVER same_event AS copies
FROM (SELECT DISTINCT * FROM terminal_log)
WINDOW same_event AS (
    PARTITION BY operation_id, some_id, datetime,
                 CASE WHEN operation_id IS NULL THEN (log_file_name, line_no) END)
QUALIFY row_number() OVER (same_event ORDER BY log_file_name DESC, line_no) = 1
