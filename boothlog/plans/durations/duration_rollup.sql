SELECT CASE grouping(SG_UF, NR_MUNICIPIO, NR_ZONA)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'municipality' WHEN 3 THEN 'state' ELSE 'round'
       END AS area_level,
       NR_TURNO, SG_UF, NR_MUNICIPIO, NR_ZONA, count(*) AS votes, avg(TEMPO_VOTO) AS mean_voto,
       max(TEMPO_VOTO) AS max_voto, avg(TEMPO_BIOMETRIA) AS mean_biometria
FROM ${vote_statistics}
WHERE TEMPO_VOTO IS NOT NULL
GROUP BY NR_TURNO, ROLLUP (SG_UF, NR_MUNICIPIO, NR_ZONA)
