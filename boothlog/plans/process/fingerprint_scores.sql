WITH lines AS (
    SELECT log_file_name, line_no, operation_id, some_id, datetime,
           last_value(nullif(regexp_extract(operation, 'Modelo de Urna: (.*)', 1), '')
                      IGNORE NULLS) OVER file AS modelo_urna,
           last_value(real_step IGNORE NULLS) OVER file AS step,
           operation LIKE 'Leitura aceita%' AS accepted,
           try_cast(regexp_extract(operation, '^Leitura (aceita|recusada), escore ([0-9]+)$', 2)
                    AS INT)::DOUBLE AS score
    FROM ${log_lines}
    WHERE operation_label_2 IN ('VOTA', 'GAP')
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
), readings AS (
    SELECT * FROM lines
    WHERE score IS NOT NULL AND step LIKE 'ATTEMPT%'
    QUALIFY operation_id IS NULL OR row_number() OVER (
        PARTITION BY operation_id, some_id, datetime ORDER BY log_file_name DESC, line_no) = 1
)
SELECT modelo_urna, step, accepted, count(*) AS readings,
       min(score) AS lowest_score, median(score) AS median_score, max(score) AS highest_score
FROM readings
GROUP BY ALL
