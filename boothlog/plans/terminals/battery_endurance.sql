WITH compared AS (
    SELECT *, lag(on_battery) OVER serial
              AND date_diff('second', lag(read_at) OVER serial, read_at) <= 1800 AS goes_on
    FROM (SELECT DISTINCT * FROM battery_readings WHERE read_at IS NOT NULL)
    WINDOW serial AS (PARTITION BY serial_no ORDER BY read_at, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
              OVER (PARTITION BY serial_no ORDER BY read_at, reading_id) AS run
    FROM compared
), measured AS (
    SELECT serial_no, date_diff('second', min(read_at), max(read_at)) AS seconds,
           first(reserve_pct ORDER BY read_at, reading_id)
               - last(reserve_pct ORDER BY read_at, reading_id) AS used
    FROM numbered
    WHERE on_battery AND reserve_pct BETWEEN 0 AND 100
    GROUP BY serial_no, run
    HAVING seconds > 0
)
SELECT serial_no, count(seconds) AS discharges,
       coalesce(sum(seconds), 0)::BIGINT AS battery_seconds,
       coalesce(sum(used), 0)::BIGINT AS reserve_used,
       CASE WHEN reserve_used > 0 THEN 100 * battery_seconds / (3600 * reserve_used) END
           AS endurance_hours,
       endurance_hours < 9 AS needs_replacement
FROM terminals LEFT JOIN measured USING (serial_no)
GROUP BY serial_no
