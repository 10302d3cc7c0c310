WITH votes AS (
    SELECT log_file_name, vote_no,
           last(datetime ORDER BY line_no) FILTER (step = 'TYPED') AS typed_at,
           last(datetime ORDER BY line_no) FILTER (step = 'ENABLED') AS enabled_at,
           last(datetime ORDER BY line_no) AS done_at,
           count(*) FILTER (step LIKE 'ATTEMPT%') AS attempts,
           bool_or(step = 'MANUAL') AS manual_release
    FROM ${segment_in_file_order}
    WHERE closed
    GROUP BY ALL
)
SELECT *,
       date_diff('second', typed_at, done_at) AS service_seconds,
       date_diff('second', enabled_at, done_at) AS booth_seconds,
       date_diff('second', lag(done_at) OVER (PARTITION BY log_file_name ORDER BY vote_no),
                 typed_at) AS idle_seconds
FROM votes
