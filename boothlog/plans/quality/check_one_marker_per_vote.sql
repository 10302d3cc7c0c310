SELECT turno, log_file_name, vote_local_id,
       count(*) FILTER (operation = 'O voto do eleitor foi computado') AS markers,
       CASE markers WHEN 0 THEN 'open' ELSE 'multiple' END AS problem,
       count(*) AS row_count, min(datetime) AS first_at, max(datetime) AS last_at
FROM ${extract_votes}
GROUP BY turno, log_file_name, vote_local_id
HAVING markers <> 1
