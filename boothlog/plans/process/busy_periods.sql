SELECT log_file_name, first_vote_no, count(*) AS votes,
       first(typed_at ORDER BY vote_no) AS started_at, last(done_at ORDER BY vote_no) AS ended_at,
       date_diff('second', started_at, ended_at) AS busy_seconds
FROM (
    SELECT *, max(vote_no) FILTER ((idle_seconds BETWEEN 0 AND 30) IS NOT TRUE)
                  OVER (PARTITION BY log_file_name ORDER BY vote_no) AS first_vote_no
    FROM ${vote_timeline}
)
GROUP BY log_file_name, first_vote_no
HAVING count(*) >= 3
