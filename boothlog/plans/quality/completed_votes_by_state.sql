SELECT uf, turno, count(*) AS votes
FROM ${extract_votes}
WHERE operation = 'O voto do eleitor foi computado'
GROUP BY ALL
