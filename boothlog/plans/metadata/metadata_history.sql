WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY log_file_name, tag ORDER BY line_no)
              - row_number() OVER (PARTITION BY log_file_name, tag, tag_value ORDER BY line_no)
              AS run
    FROM ${metadata_announcements}
    WHERE tag_value <> ''
), versions AS (
    SELECT log_file_name, tag, tag_value, min(line_no) AS from_line,
           first(datetime ORDER BY line_no) AS from_at, count(*) AS announcements
    FROM runs
    GROUP BY log_file_name, tag, tag_value, run
)
SELECT log_file_name, tag, row_number() OVER history AS version_no, tag_value, from_line,
       lead(from_line) OVER history AS to_line, from_at, announcements
FROM versions
WINDOW history AS (PARTITION BY log_file_name, tag ORDER BY from_line)
