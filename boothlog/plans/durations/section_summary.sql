SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, count(*) AS votes,
       count(IND_SUCESSO_BIOMETRIA) AS biometric_votes,
       count(*) FILTER (NOT IND_SUCESSO_BIOMETRIA) AS manual_votes,
       avg(TEMPO_DIGITACAO) AS mean_digitacao, avg(TEMPO_BIOMETRIA) AS mean_biometria,
       avg(TEMPO_VOTO) AS mean_voto, avg(TEMPO_TOTAL) AS mean_total,
       min(DT_FIM_VOTO) AS first_vote_at, max(DT_FIM_VOTO) AS last_vote_at
FROM ${vote_statistics}
WHERE TEMPO_VOTO IS NOT NULL
GROUP BY ALL
