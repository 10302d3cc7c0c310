SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO,
       (row_number() OVER (PARTITION BY NR_TURNO, SG_UF
                           ORDER BY median(TEMPO_VOTO) DESC, NR_ZONA, NR_SECAO))::INT AS rank_no,
       count(*) AS votes, median(TEMPO_VOTO) AS median_voto
FROM ${vote_statistics}
WHERE TEMPO_VOTO IS NOT NULL AND NR_TURNO IS NOT NULL AND NR_ZONA <> '' AND NR_SECAO <> ''
GROUP BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO
HAVING count(*) >= 10
QUALIFY rank_no <= 10
