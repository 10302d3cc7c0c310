WITH logged AS (
    SELECT NR_TURNO::INT AS turno, SG_UF AS uf, NR_ZONA AS zona, NR_SECAO AS secao,
           votes AS logged_votes
    FROM ${section_summary}
), official AS (
    SELECT turno, uf, zona, secao, votes_counted::BIGINT AS official_votes
    FROM ${current_official_counts} JOIN polling_sections USING (section_id)
    WHERE votes_counted IS NOT NULL
)
SELECT turno, uf, zona, secao, logged_votes, official_votes,
       logged_votes - official_votes AS difference,
       CASE WHEN logged_votes IS NULL THEN 'no_log'
            WHEN official_votes IS NULL THEN 'no_official'
            WHEN difference = 0 THEN 'equal'
            WHEN difference < 0 THEN 'fewer' ELSE 'more' END AS outcome
FROM logged FULL JOIN official USING (turno, uf, zona, secao)
