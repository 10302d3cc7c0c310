SELECT turno, uf, zona, secao, list_sort(list(DISTINCT log_file_name)) AS log_file_names,
       count(DISTINCT (log_file_name, vote_local_id)) AS file_votes,
       count(DISTINCT vote_local_id) AS merged_votes,
       count(DISTINCT vote_local_id) FILTER (files > 1) AS colliding_ids
FROM (
    SELECT *, count(DISTINCT log_file_name)
                  OVER (PARTITION BY turno, uf, zona, secao, vote_local_id) AS files
    FROM ${extract_votes}
    WHERE turno <> '' AND zona <> '' AND secao <> ''
)
GROUP BY turno, uf, zona, secao
HAVING count(DISTINCT log_file_name) > 1
