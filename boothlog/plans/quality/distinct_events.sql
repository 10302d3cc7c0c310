-- The exact numbers that the sketches estimate.
SELECT uf, count(*) AS row_count, count(DISTINCT operation_id) AS distinct_hashes,
       count(DISTINCT some_id) AS distinct_serials
FROM terminal_log
GROUP BY ROLLUP (uf)
