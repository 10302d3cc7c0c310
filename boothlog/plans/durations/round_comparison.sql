WITH sections AS (SELECT * FROM ${section_summary} WHERE NR_ZONA <> '' AND NR_SECAO <> '')
SELECT SG_UF, NR_ZONA, NR_SECAO,
       coalesce(a.votes, 0) AS votes_1, coalesce(b.votes, 0) AS votes_2,
       votes_2 - votes_1 AS votes_change,
       a.mean_voto AS mean_voto_1, b.mean_voto AS mean_voto_2,
       b.mean_voto / nullif(a.mean_voto, 0) AS time_ratio
FROM (SELECT * FROM sections WHERE NR_TURNO = 1) a
FULL JOIN (SELECT * FROM sections WHERE NR_TURNO = 2) b USING (SG_UF, NR_ZONA, NR_SECAO)
