SELECT NR_TURNO, SG_UF, metric, count(*) AS votes,
       quantile_cont(duration::DOUBLE, 0.5) AS p50,
       quantile_cont(duration::DOUBLE, 0.9) AS p90,
       quantile_cont(duration::DOUBLE, 0.99) AS p99
FROM ${vote_statistics}
UNPIVOT (duration FOR metric IN (TEMPO_DIGITACAO, TEMPO_BIOMETRIA, TEMPO_VOTO, TEMPO_TOTAL))
GROUP BY ALL
