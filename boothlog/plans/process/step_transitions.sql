SELECT from_step, to_step, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS probability,
       avg(duration) FILTER (duration >= 0) AS mean_seconds
FROM (
    SELECT step AS from_step, lead(step) OVER vote AS to_step,
           date_diff('second', datetime, lead(datetime) OVER vote) AS duration
    FROM ${segment_in_file_order}
    WHERE closed
    WINDOW vote AS (PARTITION BY log_file_name, vote_no ORDER BY line_no)
)
WHERE to_step IS NOT NULL
GROUP BY from_step, to_step
