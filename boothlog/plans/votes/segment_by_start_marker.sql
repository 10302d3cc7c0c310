SELECT turno, uf, zona, secao, log_file_name, datetime, operation,
       nullif(count(*) FILTER (operation = 'Aguardando digitação do título')
                  OVER (PARTITION BY turno, uf, zona, secao ORDER BY datetime NULLS FIRST),
              0) AS voto_id
FROM ${extract_votes}
