WITH bins AS (
    SELECT NR_TURNO, bin_start::INT AS bin_start,
           count(*) FILTER (least(TEMPO_VOTO // 10 * 10, 600) = bin_start) AS votes
    FROM (SELECT NR_TURNO, TEMPO_VOTO, unnest(range(0, 601, 10)) AS bin_start
          FROM ${vote_statistics} WHERE TEMPO_VOTO IS NOT NULL)
    GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY NR_TURNO ORDER BY bin_start)
          / sum(votes) OVER (PARTITION BY NR_TURNO) AS cumulative_share
FROM bins
