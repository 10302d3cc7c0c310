WITH dated AS (
    SELECT log_file_name, line_no, datetime,
           lag(line_no) OVER file AS previous_line_no, lag(datetime) OVER file AS previous_at
    FROM ${log_lines}
    WHERE datetime IS NOT NULL
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
)
SELECT *, date_diff('second', datetime, previous_at) AS seconds_back,
       (SELECT min(later.line_no) FROM dated later
        WHERE later.log_file_name = r.log_file_name AND later.line_no > r.line_no
          AND later.datetime >= r.previous_at) AS recovered_line_no
FROM dated r
WHERE datetime < previous_at
