WITH keyed AS (
    SELECT try_cast(turno AS TINYINT) AS NR_TURNO, uf AS SG_UF, zona AS NR_ZONA,
           secao AS NR_SECAO, vote_local_id AS NR_SEQ_VOTO,
           datetime, operation, step, phase_no, modelo_urna, municipio
    FROM ${extract_votes} JOIN ${vote_messages} USING (operation)
), timed AS (
    SELECT *, date_diff('second', lag(datetime) OVER (
                  PARTITION BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, NR_SEQ_VOTO
                  ORDER BY datetime NULLS FIRST, phase_no), datetime) AS delta
    FROM keyed
)
SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, NR_SEQ_VOTO,
       count(*) FILTER (operation LIKE 'Solicita%') AS NR_TENTATIVAS_BIOMETRIA,
       bool_and(step <> 'MANUAL') FILTER (operation LIKE 'Solicita%') AS IND_SUCESSO_BIOMETRIA,
       try_cast(sum(delta) FILTER (phase_no = 1) AS INT) AS TEMPO_DIGITACAO,
       try_cast(sum(delta) FILTER (phase_no = 2) AS INT) AS TEMPO_BIOMETRIA,
       try_cast(sum(delta) FILTER (phase_no = 3) AS INT) AS TEMPO_VOTO,
       min(datetime) AS DT_INICIO_VOTO,
       max(datetime) AS DT_FIM_VOTO,
       first(modelo_urna ORDER BY datetime NULLS FIRST, modelo_urna)
           FILTER (modelo_urna IS NOT NULL) AS DS_MODELO_URNA,
       first(municipio ORDER BY datetime NULLS FIRST, municipio)
           FILTER (municipio IS NOT NULL) AS NR_MUNICIPIO,
       try_cast(TEMPO_DIGITACAO::BIGINT + TEMPO_BIOMETRIA + TEMPO_VOTO AS INT) AS TEMPO_TOTAL
FROM timed
GROUP BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, NR_SEQ_VOTO
