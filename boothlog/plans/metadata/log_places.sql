WITH stated AS (
    SELECT log_file_name, line_no,
           regexp_extract(log_file_name, '-([0-9]+)-([0-9]+)-([0-9]+)\.csv$', ['m', 'z', 's']) AS n,
           if(operation_label_2 IN ('VOTA', 'GAP'), operation, '') AS message,
           nullif(regexp_extract(message, 'Município: ([0-9]+)', 1), '') AS m,
           nullif(regexp_extract(message, 'Zona Eleitoral: ([0-9]+)', 1), '') AS z,
           nullif(regexp_extract(message, 'Seção Eleitoral: ([0-9]+)', 1), '') AS s
    FROM ${repaired_log}
)
SELECT log_file_name,
       coalesce(nullif(min(n.m), ''), arg_max(m, line_no)) AS municipio,
       coalesce(nullif(min(n.z), ''), arg_max(z, line_no)) AS zona,
       coalesce(nullif(min(n.s), ''), arg_max(s, line_no)) AS secao
FROM stated
GROUP BY ALL
