SELECT *, date_diff('second', DT_INICIO_VOTO, DT_FIM_VOTO) AS MAX_TIME_POSSIBLE,
       (MAX_TIME_POSSIBLE < TEMPO_TOTAL) IS NOT TRUE AS passed
FROM (
    SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, min(DT_INICIO_VOTO) AS DT_INICIO_VOTO,
           max(DT_FIM_VOTO) AS DT_FIM_VOTO, sum(TEMPO_TOTAL)::BIGINT AS TEMPO_TOTAL
    FROM ${vote_statistics}
    GROUP BY ALL
)
