WITH lines AS (
    SELECT log_file_name, line_no, datetime, some_id, count(*) AS copies,
           greatest(line_no - 1 - greatest(
               lag(line_no) OVER (PARTITION BY log_file_name ORDER BY line_no), 0), 0) AS skipped
    FROM terminal_log
    GROUP BY log_file_name, line_no, datetime, some_id
)
SELECT log_file_name, sum(copies)::BIGINT AS row_count, count(*) AS line_count,
       sum(skipped)::BIGINT AS missing_lines, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (datetime IS NULL) AS undated_lines,
       min(datetime) AS first_at, max(datetime) AS last_at, count(DISTINCT some_id) AS serials
FROM lines
GROUP BY log_file_name
