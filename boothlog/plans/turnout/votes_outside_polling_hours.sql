SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, count(*) AS votes,
       count(*) FILTER (national_time < TIME '08:00:00') AS early_votes,
       count(*) FILTER (national_time > TIME '17:00:00') AS late_votes,
       greatest(date_diff('second', TIME '17:00:00', max(national_time)), 0) AS overrun_seconds
FROM (
    SELECT *, (DT_FIM_VOTO - to_hours(clock_offset_hours))::TIME AS national_time
    FROM ${vote_statistics} JOIN municipalities ON municipio = NR_MUNICIPIO
    WHERE TEMPO_VOTO IS NOT NULL
)
GROUP BY ALL
HAVING early_votes + late_votes > 0
