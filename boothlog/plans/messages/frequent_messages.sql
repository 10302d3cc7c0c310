SELECT operation, count(*) AS estimated_rows
FROM terminal_log
WHERE operation IS NOT NULL
GROUP BY operation
HAVING 500 * count(*) >= (SELECT count(operation) FROM terminal_log)
