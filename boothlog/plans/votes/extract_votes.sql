WITH taken AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
           coalesce(datetime, '-infinity'::TIMESTAMP) AS instant
    FROM terminal_log
    WHERE operation_label_2 IN ('VOTA', 'GAP')
), announced AS (
    SELECT uf, log_file_name, instant, tag,
           arg_max(regexp_extract(operation, pattern, 1), line_no) AS tag_value
    FROM taken JOIN ${announcement_tags} ON contains(operation, keyword)
    GROUP BY ALL
), numbered AS (
    SELECT taken.*,
           count(*) FILTER (step = 'DONE') OVER (PARTITION BY uf, log_file_name ORDER BY instant)
               - (step = 'DONE')::INT AS vote_local_id
    FROM taken JOIN ${vote_messages} USING (operation)
)
SELECT v.datetime, v.operation, v.log_file_name,
       arg_max(a.tag_value, a.instant) FILTER (a.tag = 'modelo_urna') AS modelo_urna,
       arg_max(a.tag_value, a.instant) FILTER (a.tag = 'municipio') AS municipio,
       arg_max(a.tag_value, a.instant) FILTER (a.tag = 'secao') AS secao,
       v.vote_local_id,
       nullif(arg_max(a.tag_value, a.instant) FILTER (a.tag = 'turno'), '') AS turno,
       v.uf,
       nullif(arg_max(a.tag_value, a.instant) FILTER (a.tag = 'zona'), '') AS zona
FROM numbered v
LEFT JOIN announced a
    ON a.uf = v.uf AND a.log_file_name = v.log_file_name AND a.instant <= v.instant
GROUP BY v.row_id, v.datetime, v.operation, v.log_file_name, v.vote_local_id, v.uf
