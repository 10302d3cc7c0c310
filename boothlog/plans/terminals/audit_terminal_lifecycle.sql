WITH marked AS (
    SELECT DISTINCT log_file_name, line_no, datetime, operation,
           regexp_full_match(operation, 'Pacote [0-9]+ conferido, [0-9]+ arquivos') AS is_load,
           nullif(regexp_extract(operation, '^Lacre ([0-9]+) aplicado$', 1), '') AS seal,
           nullif(regexp_extract(operation, '^Resultado gravado na mídia ([0-9]+)$', 1), '')
               AS medium,
           regexp_full_match(operation, 'Autoteste de (teclado|leitor|tela|áudio) concluído')
               AS is_test
    FROM terminal_log
), openings AS (
    SELECT log_file_name, line_no AS open_line, datetime AS opened_at, load_line,
           lag(line_no) OVER file AS earlier, lead(line_no) OVER file AS later
    FROM (SELECT *, max(line_no) FILTER (is_load)
                    OVER (PARTITION BY log_file_name ORDER BY line_no) AS load_line FROM marked)
    WHERE operation = 'Recepção de eleitores aberta'
    WINDOW file AS (PARTITION BY log_file_name ORDER BY line_no)
)
SELECT log_file_name, open_line, opened_at, load_line,
       arg_max(seal, line_no) FILTER (line_no BETWEEN load_line AND open_line) AS seal_no,
       count(DISTINCT operation) FILTER (is_test AND line_no BETWEEN load_line AND open_line)::INT
           AS self_tests,
       count(*) FILTER (operation = 'Relatório de abertura impresso' AND line_no < open_line
                        AND (earlier IS NULL OR line_no > earlier)) > 0 AS report_printed,
       arg_min(medium, line_no) FILTER (line_no > open_line AND (later IS NULL OR line_no < later))
           AS result_medium,
       seal_no IS NOT NULL AND self_tests = 4 AND report_printed AND result_medium IS NOT NULL
           AS passed
FROM openings JOIN marked USING (log_file_name)
GROUP BY log_file_name, open_line, opened_at, load_line
