WITH logs AS (
    SELECT DISTINCT uf, log_file_name FROM terminal_log
), candidates AS (
    SELECT uf, log_file_name, section_id, 'announced' AS basis, count(*) AS lines
    FROM (SELECT DISTINCT uf, log_file_name, line_no FROM terminal_log)
    JOIN ${fill_metadata_in_file_order} USING (log_file_name, line_no)
    JOIN polling_sections USING (uf, zona, secao)
    GROUP BY ALL
    UNION ALL
    SELECT uf, log_file_name, section_id, 'name', 0
    FROM logs JOIN polling_sections USING (uf)
    WHERE zona = nullif(regexp_extract(log_file_name, '-([0-9]+)-([0-9]+)\.csv$', 1), '')
      AND secao = regexp_extract(log_file_name, '-([0-9]+)-([0-9]+)\.csv$', 2)
), chosen AS (
    SELECT uf, log_file_name, first(section_id ORDER BY lines DESC, section_id) AS section_id,
           coalesce(min(basis), 'none') AS basis, count(*) FILTER (lines > 0) AS sections_announced
    FROM logs LEFT JOIN candidates USING (uf, log_file_name)
    GROUP BY ALL
)
SELECT chosen.*, municipio, zona, secao FROM chosen LEFT JOIN polling_sections USING (section_id)
