WITH days AS (
    SELECT DISTINCT log_file_name, datetime::DATE AS log_date
    FROM terminal_log WHERE datetime IS NOT NULL
), stated AS (
    SELECT *, row_number() OVER (ORDER BY datetime, line_no) AS recency
    FROM ${metadata_announcements} WHERE tag_value <> ''
)
SELECT d.log_file_name, d.log_date,
       arg_max(tag_value, recency) FILTER (tag = 'modelo_urna') AS modelo_urna,
       arg_max(tag_value, recency) FILTER (tag = 'municipio') AS municipio,
       arg_max(tag_value, recency) FILTER (tag = 'zona') AS zona,
       arg_max(tag_value, recency) FILTER (tag = 'secao') AS secao,
       arg_max(tag_value, recency) FILTER (tag = 'turno') AS turno
FROM days d
LEFT JOIN stated a ON a.log_file_name = d.log_file_name AND a.datetime::DATE <= d.log_date
GROUP BY d.log_file_name, d.log_date
