SELECT log_file_name, tag, tag_value AS announced_value, named_value,
       count(*) AS announcements, min(line_no) AS first_line
FROM (
    SELECT *, string_split(log_file_name[:-5], '-')[
                  CASE tag WHEN 'municipio' THEN -3 WHEN 'zona' THEN -2 WHEN 'secao' THEN -1 END
              ] AS named_value
    FROM ${metadata_announcements}
    WHERE regexp_matches(log_file_name, '-[0-9]+-[0-9]+-[0-9]+\.csv$')
)
WHERE tag_value <> '' AND tag_value <> named_value
GROUP BY ALL
