SELECT file_path AS log_file_name, line_no, datetime,
       nullif(fields[2], '') AS operation_label, nullif(fields[3], '') AS some_id,
       nullif(fields[4], '') AS operation_label_2, nullif(fields[5], '') AS operation,
       nullif(fields[6], '') AS operation_id,
       split_part(split_part(file_path, '/', 1), '_', 2) AS uf,
       split_part(file_path, '_', 1) AS turno
FROM ${delivered_lines}
