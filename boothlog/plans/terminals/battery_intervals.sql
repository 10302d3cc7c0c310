WITH lines AS (SELECT * FROM ${log_lines}), switches AS (
    SELECT * FROM lines
    WHERE operation IN ('Alimentação pela bateria', 'Alimentação pela rede')
    QUALIFY operation IS DISTINCT FROM
        lag(operation) OVER (PARTITION BY log_file_name ORDER BY line_no)
), intervals AS (
    SELECT log_file_name, line_no AS start_line, lead(line_no) OVER file AS end_line,
           datetime AS started_at, lead(datetime) OVER file AS ended_at
    FROM switches
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
    QUALIFY operation = 'Alimentação pela bateria'
)
SELECT *, date_diff('second', started_at, ended_at) AS battery_seconds,
       (SELECT count(*) FROM lines l
        WHERE l.log_file_name = i.log_file_name AND real_step = 'DONE'
          AND line_no > start_line AND (end_line IS NULL OR line_no < end_line)) AS votes
FROM intervals i
