WITH merged AS MATERIALIZED ${merged_log}
SELECT * FROM (
    WITH terminal_log AS (SELECT * FROM merged)
    SELECT * FROM ${vote_statistics}
)
