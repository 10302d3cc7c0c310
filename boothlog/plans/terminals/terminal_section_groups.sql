WITH RECURSIVE uses AS (
    SELECT DISTINCT
           uf || regexp_extract(log_file_name, '(-[0-9]+-[0-9]+)\.csv$', 1) AS section_code,
           nullif(some_id, '99999999') AS serial
    FROM terminal_log
    WHERE regexp_matches(log_file_name, '-[0-9]+-[0-9]+\.csv$')
), reach(section_code, reached) AS (
    SELECT section_code, section_code FROM uses
    UNION
    SELECT r.section_code, b.section_code
    FROM reach r JOIN uses a ON a.section_code = r.reached JOIN uses b ON b.serial = a.serial
)
SELECT r.section_code, min(reached) AS group_code, count(DISTINCT reached) AS group_sections,
       count(DISTINCT serial) AS group_serials
FROM reach r JOIN uses u ON u.section_code = r.reached
GROUP BY r.section_code
