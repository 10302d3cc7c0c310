SELECT uf, time_bucket(INTERVAL 15 MINUTE, datetime) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS votes
FROM (
    SELECT DISTINCT uf, some_id, datetime, operation_id
    FROM ${log_lines}
    WHERE real_step = 'DONE' AND datetime IS NOT NULL
)
GROUP BY uf, window_start
