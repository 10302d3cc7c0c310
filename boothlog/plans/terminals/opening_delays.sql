WITH days AS (
    SELECT log_file_name, datetime::DATE AS vote_date,
           min(datetime) FILTER (operation = 'Recepção de eleitores aberta') AS opened_at,
           max(datetime) FILTER (operation = 'Recepção de eleitores encerrada') AS closed_at
    FROM ${repaired_log}
    WHERE operation_label_2 IN ('VOTA', 'GAP')
    GROUP BY ALL
)
SELECT days.*,
       date_diff('second', vote_date + TIME '08:00:00', opened_at - to_hours(clock_offset_hours))
           AS delay_seconds
FROM days
JOIN ${log_places} USING (log_file_name)
LEFT JOIN municipalities USING (municipio)
WHERE opened_at IS NOT NULL
