WITH fields(field, keyword, pattern) AS (VALUES
    ('modelo', 'Modelo de Urna', 'Modelo de Urna: (.*)'),
    ('turno', 'Turno da UE', 'Turno da UE: (.*)'),
    ('municipio', 'Município', 'Município: (.*)'),
    ('zona', 'Zona', 'Zona Eleitoral: (.*)'),
    ('secao', 'Seção', 'Seção Eleitoral: (.*)')
), earliest AS (
    SELECT log_file_name, field,
           CASE WHEN regexp_matches(operation, pattern)
                THEN regexp_extract(operation, pattern, 1) END AS field_value
    FROM terminal_log JOIN fields ON contains(operation, keyword)
    WHERE operation_label_2 = 'GAP' AND datetime > TIMESTAMP '2022-10-02 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY log_file_name, field ORDER BY line_no) = 1
)
SELECT log_file_name,
       max(field_value) FILTER (field = 'modelo') AS modelo,
       max(field_value) FILTER (field = 'turno') AS turno,
       max(field_value) FILTER (field = 'municipio') AS municipio,
       max(field_value) FILTER (field = 'zona') AS zona,
       max(field_value) FILTER (field = 'secao') AS secao
FROM (SELECT DISTINCT log_file_name FROM terminal_log) LEFT JOIN earliest USING (log_file_name)
GROUP BY log_file_name
