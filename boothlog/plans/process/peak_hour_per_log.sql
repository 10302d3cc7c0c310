SELECT log_file_name, vote_date, count(*) AS votes, max(in_hour) AS peak_votes,
       first(datetime ORDER BY in_hour DESC, datetime) AS peak_start
FROM (
    SELECT log_file_name, datetime, datetime::DATE AS vote_date,
           count(*) OVER (PARTITION BY log_file_name, datetime::DATE ORDER BY datetime
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS in_hour
    FROM ${log_lines}
    WHERE real_step = 'DONE' AND datetime IS NOT NULL
)
GROUP BY ALL
