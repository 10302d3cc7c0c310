WITH stays AS MATERIALIZED (
    SELECT place_id, NR_TURNO, row_number() OVER () AS stay_id,
           DT_FIM_VOTO - to_seconds(TEMPO_VOTO) AS entered, DT_FIM_VOTO AS finished
    FROM ${vote_statistics}
    JOIN polling_sections ON uf = SG_UF AND zona = NR_ZONA AND secao = NR_SECAO
    WHERE NR_TURNO IS NOT NULL AND TEMPO_VOTO > 0 AND place_id IS NOT NULL
), entries AS (
    SELECT a.*, count(*) AS booths
    FROM stays a JOIN stays b USING (place_id, NR_TURNO)
    WHERE b.entered <= a.entered AND a.entered < b.finished
    GROUP BY ALL
), covered AS (
    SELECT *, greatest(entered, max(finished) OVER (
                  PARTITION BY place_id, NR_TURNO ORDER BY entered, stay_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS uncovered_from
    FROM entries
)
SELECT place_id, NR_TURNO, count(*) AS votes, max(booths) AS peak_booths,
       first(entered ORDER BY booths DESC, entered) AS peak_at,
       sum(greatest(date_diff('second', uncovered_from, finished), 0))::BIGINT AS busy_seconds
FROM covered
GROUP BY ALL
