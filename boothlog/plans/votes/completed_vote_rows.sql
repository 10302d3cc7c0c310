SELECT * FROM ${extract_votes}
QUALIFY count(*) FILTER (operation = 'O voto do eleitor foi computado')
            OVER (PARTITION BY turno, log_file_name, vote_local_id) = 1
