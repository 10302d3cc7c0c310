WITH kept AS (
    SELECT * FROM ${log_lines} WHERE step IS NOT NULL
), waits AS (
    SELECT log_file_name, operation_id, line_no AS wait_line,
           (row_number() OVER (PARTITION BY log_file_name ORDER BY line_no) - 1) % 2 + 1 AS marker
    FROM kept WHERE step = 'AWAIT'
)
SELECT k.log_file_name, k.line_no, k.datetime, k.operation_label, k.some_id, k.operation_label_2,
       k.operation, k.operation_id, h.municipio, h.secao, h.zona, h.turno, h.modelo, k.uf,
       (last_value(w.marker IGNORE NULLS) OVER (
           PARTITION BY k.log_file_name ORDER BY k.line_no, w.wait_line))::INT AS op_id
FROM kept k
LEFT JOIN waits w ON w.log_file_name = k.log_file_name AND w.operation_id = k.operation_id
JOIN ${log_header_metadata} h ON h.log_file_name = k.log_file_name
