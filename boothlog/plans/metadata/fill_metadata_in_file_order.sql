SELECT l.log_file_name, l.line_no,
       arg_max(a.tag_value, a.line_no) FILTER (a.tag = 'modelo_urna') AS modelo_urna,
       arg_max(a.tag_value, a.line_no) FILTER (a.tag = 'municipio') AS municipio,
       arg_max(a.tag_value, a.line_no) FILTER (a.tag = 'zona') AS zona,
       arg_max(a.tag_value, a.line_no) FILTER (a.tag = 'secao') AS secao,
       arg_max(a.tag_value, a.line_no) FILTER (a.tag = 'turno') AS turno
FROM terminal_log l
LEFT JOIN (SELECT * FROM ${metadata_announcements} WHERE tag_value <> '') a
    ON a.log_file_name = l.log_file_name AND a.line_no <= l.line_no
GROUP BY l.log_file_name, l.line_no
