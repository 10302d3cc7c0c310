SELECT log_file_name, done_at::DATE AS vote_date,
       count(*) FILTER (hour(done_at) < 10) / count(*) AS share_early,
       count(*) FILTER (hour(done_at) IN (10, 11)) / count(*) AS share_morning,
       count(*) FILTER (hour(done_at) IN (12, 13)) / count(*) AS share_midday,
       count(*) FILTER (hour(done_at) >= 14) / count(*) AS share_afternoon
FROM ${vote_timeline}
WHERE done_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
