WITH logged AS (
    SELECT *, count(*) OVER (PARTITION BY log_file_name) AS set_size
    FROM (SELECT DISTINCT log_file_name, some_id, datetime, operation_id FROM terminal_log)
    WHERE some_id IS NOT NULL AND datetime IS NOT NULL AND operation_id IS NOT NULL
)
SELECT a.log_file_name AS file_a, b.log_file_name AS file_b,
       a.set_size AS events_a, b.set_size AS events_b, count(*) AS shared_events,
       count(*) / least(a.set_size, b.set_size) AS containment
FROM logged a JOIN logged b USING (some_id, datetime, operation_id)
WHERE a.log_file_name < b.log_file_name
GROUP BY 1, 2, 3, 4
