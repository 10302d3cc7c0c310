SELECT log_file_name, min(vote_no) AS first_vote_no, count(*) AS votes,
       first(done_at ORDER BY vote_no) AS first_done_at,
       last(done_at ORDER BY vote_no) AS last_done_at
FROM (
    SELECT *, vote_no - row_number() OVER (PARTITION BY log_file_name ORDER BY vote_no) AS streak
    FROM ${vote_timeline}
    WHERE manual_release
)
GROUP BY log_file_name, streak
HAVING count(*) >= 3
