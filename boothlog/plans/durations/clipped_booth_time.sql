WITH RECURSIVE clipping(NR_TURNO, SG_UF, votes, passes, kept) AS (
    SELECT NR_TURNO, SG_UF, count(*), 0, list(TEMPO_VOTO::HUGEINT)
    FROM ${vote_statistics} WHERE TEMPO_VOTO IS NOT NULL GROUP BY NR_TURNO, SG_UF
    UNION ALL
    SELECT NR_TURNO, SG_UF, votes, passes + 1, inside
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - total) * (n * x - total)
                                      <= 9 * (n * squares - total * total)] AS inside
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                     list_sum([x * x FOR x IN kept]) AS squares FROM clipping)
    )
    WHERE len(inside) < n
)
SELECT NR_TURNO, SG_UF, votes, passes, len(kept) AS kept_votes,
       list_avg(kept) AS clipped_mean, list_stddev_pop(kept::DOUBLE[]) AS clipped_stddev
FROM clipping
QUALIFY passes = max(passes) OVER (PARTITION BY NR_TURNO, SG_UF)
