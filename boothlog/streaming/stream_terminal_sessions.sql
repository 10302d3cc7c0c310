WITH timed AS (
    SELECT some_id, datetime, operation_label,
           date_diff('second', lag(datetime) OVER (PARTITION BY some_id ORDER BY datetime),
                     datetime) AS silence
    FROM terminal_log
    WHERE some_id IS NOT NULL AND datetime IS NOT NULL
)
SELECT some_id, min(datetime) AS first_at, max(datetime) AS last_at, count(*) AS row_count,
       count(*) FILTER (operation_label = 'ERRO') AS errors
FROM (
    SELECT *, count(*) FILTER (silence > 1800)
                  OVER (PARTITION BY some_id ORDER BY datetime) AS session_no
    FROM timed
)
GROUP BY some_id, session_no
