WITH slots AS (
    SELECT NR_TURNO, region_name,
           time_bucket(INTERVAL 15 MINUTE, DT_FIM_VOTO - to_hours(coalesce(clock_offset_hours, 0)))
               AS slot_start,
           count(*) AS votes
    FROM ${vote_statistics} LEFT JOIN municipalities ON municipio = NR_MUNICIPIO
    WHERE TEMPO_VOTO IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER (PARTITION BY NR_TURNO, region_name ORDER BY slot_start))::BIGINT
              AS cumulative_votes
FROM slots
