WITH taken AS (
    SELECT * EXCLUDE (turno),
           CASE operation WHEN 'Documento não consta do caderno' THEN 'not_found'
                          WHEN 'Atendimento cancelado pela mesa' THEN 'cancelled'
                          ELSE step END AS kind
    FROM ${log_lines}
    WHERE operation_label_2 IN ('VOTA', 'GAP')
      AND kind IN ('AWAIT', 'TYPED', 'DONE', 'not_found', 'cancelled')
), timed AS (
    SELECT *, date_diff('second', lag(datetime) OVER file, datetime) AS seconds,
           CASE WHEN lag(kind) OVER file = 'TYPED' AND seconds >= 0 THEN seconds END AS cost
    FROM taken
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
), kept AS (
    SELECT * FROM timed
    WHERE kind NOT IN ('AWAIT', 'DONE')
    QUALIFY operation_id IS NULL OR row_number() OVER (
        PARTITION BY operation_id, some_id, datetime ORDER BY log_file_name DESC, line_no) = 1
)
SELECT turno, uf, zona, secao, count(*) FILTER (kind = 'TYPED') AS identifications,
       count(*) FILTER (kind = 'not_found') AS not_found,
       count(*) FILTER (kind = 'cancelled') AS cancelled,
       count(*) FILTER (kind <> 'TYPED' AND cost IS NULL) AS untimed,
       coalesce(sum(cost) FILTER (kind <> 'TYPED'), 0)::BIGINT AS lost_seconds
FROM kept JOIN ${fill_metadata_in_file_order} USING (log_file_name, line_no)
GROUP BY ALL
