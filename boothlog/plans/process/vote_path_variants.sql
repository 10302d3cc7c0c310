SELECT step_path, count(*) AS votes, count(*) / sum(count(*)) OVER () AS vote_share,
       avg(duration) AS mean_seconds
FROM (
    SELECT string_agg(step, '>' ORDER BY line_no) AS step_path,
           date_diff('second', min(datetime), max(datetime)) AS duration
    FROM ${segment_in_file_order}
    GROUP BY log_file_name, vote_no
)
GROUP BY step_path
