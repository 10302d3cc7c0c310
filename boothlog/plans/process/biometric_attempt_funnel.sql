WITH votes AS (
    SELECT last(datetime ORDER BY line_no)::DATE AS vote_date,
           max(try_cast(right(step, 1) AS INT)) AS depth, bool_or(step = 'MANUAL') AS manual
    FROM ${segment_in_file_order}
    WHERE closed
    GROUP BY log_file_name, vote_no
)
SELECT vote_date, attempt_no,
       count(*) FILTER (depth >= attempt_no) AS reached,
       count(*) FILTER (depth = attempt_no AND NOT manual) AS accepted,
       count(*) FILTER (depth = attempt_no AND manual) AS released,
       accepted / nullif(reached, 0) AS accept_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt_no FROM votes WHERE depth IS NOT NULL)
GROUP BY vote_date, attempt_no
