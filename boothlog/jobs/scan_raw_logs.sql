SELECT nullif(fields[1], '') AS datetime, nullif(fields[2], '') AS operation_label,
       nullif(fields[3], '') AS log_id, nullif(fields[4], '') AS operation_label_2,
       nullif(fields[5], '') AS operation, nullif(fields[6], '') AS operation_id
FROM ${delivered_lines}
