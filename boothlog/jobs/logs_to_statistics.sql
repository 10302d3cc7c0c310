WITH terminal_log AS MATERIALIZED ${convert_logs}
SELECT * FROM ${vote_statistics}
