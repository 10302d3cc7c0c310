SELECT NR_TURNO, DS_MODELO_URNA, count(*) AS votes,
       count(*) FILTER (IND_SUCESSO_BIOMETRIA) / count(*) AS success_rate,
       count(*) FILTER (IND_SUCESSO_BIOMETRIA AND NR_TENTATIVAS_BIOMETRIA = 1) / count(*)
           AS first_try_rate,
       avg(NR_TENTATIVAS_BIOMETRIA) AS mean_attempts, avg(TEMPO_BIOMETRIA) AS mean_biometria
FROM ${vote_statistics}
WHERE NR_TENTATIVAS_BIOMETRIA > 0
GROUP BY ALL
