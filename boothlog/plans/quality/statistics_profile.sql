WITH votes AS MATERIALIZED (SELECT * FROM ${vote_statistics})
SELECT 'state_round' AS profile, SG_UF AS bucket, NR_TURNO, count(*) AS total
FROM votes GROUP BY 2, 3
UNION ALL
SELECT 'day', strftime(DT_INICIO_VOTO, '%Y-%m-%d'), NULL, count(*) FROM votes GROUP BY 2
UNION ALL
SELECT 'attempts', NR_TENTATIVAS_BIOMETRIA::VARCHAR, NULL, count(*) FROM votes GROUP BY 2
UNION ALL
SELECT 'success', IND_SUCESSO_BIOMETRIA::VARCHAR, NULL, count(*) FROM votes GROUP BY 2
UNION ALL
SELECT 'nulls', column_name, NULL, total
FROM (SELECT count(*) - count(COLUMNS(*)) FROM votes) UNPIVOT (total FOR column_name IN (*))
