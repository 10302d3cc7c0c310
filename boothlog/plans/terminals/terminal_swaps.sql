WITH stints AS (
    SELECT uf, zona, secao, datetime::DATE AS vote_date, some_id,
           if(some_id = '99999999', split_part(split_part(log_file_name, '/', -1), '-', 1), '')
               AS slot,
           min(datetime) AS first_at, max(datetime) AS last_at
    FROM ${log_lines} JOIN ${log_places} USING (log_file_name)
    WHERE real_step = 'DONE' AND datetime IS NOT NULL AND some_id IS NOT NULL
      AND zona IS NOT NULL AND secao IS NOT NULL
    GROUP BY ALL
)
SELECT uf, zona, secao, vote_date, lag(some_id) OVER one_day AS old_serial, some_id AS new_serial,
       lag(last_at) OVER one_day AS stopped_at, first_at AS resumed_at,
       date_diff('second', stopped_at, resumed_at) AS downtime_seconds
FROM stints
WINDOW one_day AS (PARTITION BY uf, zona, secao, vote_date ORDER BY first_at, some_id, slot)
QUALIFY old_serial IS NOT NULL
