WITH taken AS (
    SELECT datetime::DATE AS vote_date,
           regexp_extract(operation, '^Escolha registrada para o cargo ([0-9]+)$', 1) AS office,
           lag(step) OVER file AS previous_step,
           date_diff('second', lag(datetime) OVER file, datetime) AS duration
    FROM ${log_lines}
    WHERE operation_label_2 = 'VOTA' AND (step IN ('ENABLED', 'DONE') OR office <> '')
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
)
SELECT vote_date, office, count(*) AS choices, avg(duration) AS mean_seconds,
       max(duration) AS max_seconds
FROM taken
WHERE office <> '' AND previous_step IS DISTINCT FROM 'DONE' AND duration >= 0
GROUP BY ALL
