SELECT turno, uf, log_file_name, datetime, operation, zona, secao, vote_local_id
FROM ${extract_votes}
WHERE turno IS NULL
