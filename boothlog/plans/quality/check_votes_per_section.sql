SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, count(*) AS votes, count(*) <= 500 AS passed
FROM ${vote_statistics}
GROUP BY ALL
