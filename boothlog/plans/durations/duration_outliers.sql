WITH centred AS (
    SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, NR_SEQ_VOTO, TEMPO_VOTO,
           median(TEMPO_VOTO::DOUBLE) OVER (PARTITION BY NR_TURNO, SG_UF, NR_ZONA) AS zone_median
    FROM ${vote_statistics}
    WHERE TEMPO_VOTO IS NOT NULL
)
SELECT *, median(abs(TEMPO_VOTO - zone_median))
              OVER (PARTITION BY NR_TURNO, SG_UF, NR_ZONA) AS zone_mad
FROM centred
QUALIFY zone_mad > 0 AND abs(TEMPO_VOTO - zone_median) > 5 * zone_mad
