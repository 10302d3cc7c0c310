WITH keyed AS (
    SELECT try_cast(turno AS TINYINT) AS NR_TURNO, uf AS SG_UF, zona, secao, datetime, operation,
           (NR_TURNO, uf, zona, secao, vote_local_id) AS vote, row_number() OVER () AS row_id
    FROM ${extract_votes}
), completions AS (
    SELECT *, count(datetime) OVER (PARTITION BY vote) AS dated_rows
    FROM keyed
    QUALIFY operation = 'O voto do eleitor foi computado'
), fates AS (
    SELECT NR_TURNO, SG_UF,
           CASE WHEN NR_TURNO IS NULL OR zona IS NULL OR coalesce(secao, '') = ''
                    THEN 'unattributed'
                WHEN datetime IS NULL THEN 'undated'
                WHEN row_number() OVER (PARTITION BY vote, datetime ORDER BY row_id) > 1
                    THEN 'repeated'
                WHEN datetime > min(datetime) OVER (PARTITION BY vote) THEN 'collided'
                WHEN dated_rows = 1 THEN 'untimed'
                ELSE 'counted' END AS fate
    FROM completions
)
SELECT NR_TURNO, SG_UF, count(*) AS completions,
       count(*) FILTER (fate = 'unattributed') AS unattributed,
       count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'collided') AS collided,
       count(*) FILTER (fate = 'untimed') AS untimed,
       count(*) FILTER (fate = 'counted') AS counted
FROM fates
GROUP BY ALL
