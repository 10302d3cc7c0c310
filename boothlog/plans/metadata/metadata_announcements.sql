SELECT DISTINCT log_file_name, line_no, tag, datetime,
       regexp_extract(operation, pattern, 1) AS tag_value
FROM terminal_log JOIN ${announcement_tags} ON contains(operation, keyword)
WHERE operation_label_2 IN ('VOTA', 'GAP')
