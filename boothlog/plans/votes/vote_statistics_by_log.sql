WITH tagged AS (
    SELECT log_file_name, datetime, step, uf,
           count(*) FILTER (step = 'DONE') OVER so_far - (step = 'DONE')::INT AS vote_no,
           last_value(nullif(regexp_extract(operation, 'Modelo de Urna: (.*)', 1), '')
                      IGNORE NULLS) OVER so_far AS model,
           last_value(nullif(regexp_extract(operation, 'Município: ([0-9]+)', 1), '')
                      IGNORE NULLS) OVER so_far AS municipality,
           last_value(nullif(regexp_extract(operation, 'Zona Eleitoral: ([0-9]+)', 1), '')
                      IGNORE NULLS) OVER so_far AS NR_ZONA,
           last_value(nullif(regexp_extract(operation, 'Seção Eleitoral: ([0-9]+)', 1), '')
                      IGNORE NULLS) OVER so_far AS NR_SECAO,
           try_cast(last_value(nullif(regexp_extract(operation, 'Turno da UE: ([0-9]+)', 1), '')
                               IGNORE NULLS) OVER so_far AS TINYINT) AS NR_TURNO
    FROM ${log_lines}
    WHERE operation_label_2 IN ('VOTA', 'GAP')
    WINDOW so_far AS (PARTITION BY uf, log_file_name ORDER BY datetime NULLS FIRST, line_no)
), timed AS (
    SELECT *, date_diff('second', lag(datetime) OVER (
                  PARTITION BY log_file_name, NR_TURNO, uf, NR_ZONA, NR_SECAO, vote_no
                  ORDER BY datetime NULLS FIRST, phase_no), datetime) AS delta
    FROM tagged JOIN ${vote_messages} USING (step)
)
SELECT log_file_name, NR_TURNO, uf AS SG_UF, NR_ZONA, NR_SECAO, vote_no AS NR_SEQ_VOTO,
       count(*) FILTER (operation LIKE 'Solicita%') AS NR_TENTATIVAS_BIOMETRIA,
       bool_and(step <> 'MANUAL') FILTER (operation LIKE 'Solicita%') AS IND_SUCESSO_BIOMETRIA,
       try_cast(sum(delta) FILTER (phase_no = 1) AS INT) AS TEMPO_DIGITACAO,
       try_cast(sum(delta) FILTER (phase_no = 2) AS INT) AS TEMPO_BIOMETRIA,
       try_cast(sum(delta) FILTER (phase_no = 3) AS INT) AS TEMPO_VOTO,
       min(datetime) AS DT_INICIO_VOTO,
       max(datetime) AS DT_FIM_VOTO,
       first(model ORDER BY datetime NULLS FIRST, model)
           FILTER (model IS NOT NULL) AS DS_MODELO_URNA,
       first(municipality ORDER BY datetime NULLS FIRST, municipality)
           FILTER (municipality IS NOT NULL) AS NR_MUNICIPIO,
       try_cast(TEMPO_DIGITACAO::BIGINT + TEMPO_BIOMETRIA + TEMPO_VOTO AS INT) AS TEMPO_TOTAL
FROM timed
GROUP BY log_file_name, NR_TURNO, uf, NR_ZONA, NR_SECAO, vote_no
