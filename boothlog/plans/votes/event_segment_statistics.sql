WITH numbered AS (
    SELECT user_id, ts, event_type,
           CASE WHEN event_type IN ('signup', 'click') THEN 'a'
                WHEN event_type IN ('view', 'error') THEN 'b' ELSE 'c' END AS phase,
           count(*) FILTER (event_type = 'purchase')
               OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST)
               - (event_type = 'purchase')::INT AS segment_no
    FROM events
    WHERE event_type IN ('signup', 'click', 'view', 'error', 'purchase')
), timed AS (
    SELECT *, date_diff('second', lag(date_trunc('second', ts)) OVER (
                  PARTITION BY user_id, segment_no ORDER BY ts NULLS FIRST, phase),
                  date_trunc('second', ts)) AS delta
    FROM numbered
)
SELECT user_id, segment_no,
       count(*) FILTER (phase = 'b') AS attempts,
       bool_and(event_type <> 'error') FILTER (phase = 'b') AS success,
       (sum(delta) FILTER (phase = 'a'))::BIGINT AS seconds_a,
       (sum(delta) FILTER (phase = 'b'))::BIGINT AS seconds_b,
       (sum(delta) FILTER (phase = 'c'))::BIGINT AS seconds_c,
       seconds_a + seconds_b + seconds_c AS seconds_total,
       min(ts) AS first_at, max(ts) AS last_at
FROM timed
GROUP BY user_id, segment_no
