SELECT turno, uf, column_name, count(*) AS row_count, count(*) - count(field) AS null_count,
       count(DISTINCT field) AS distinct_count
FROM (SELECT * REPLACE (datetime::VARCHAR AS datetime) FROM terminal_log)
UNPIVOT INCLUDE NULLS (field FOR column_name IN (
    datetime, operation_label, some_id, operation_label_2, operation, operation_id))
GROUP BY turno, uf, column_name
