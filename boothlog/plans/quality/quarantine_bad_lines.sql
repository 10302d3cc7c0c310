SELECT * FROM (
    SELECT file_path, line_no,
           CASE WHEN len(fields) < 6 THEN 'too_few_fields'
                WHEN len(fields) > 6 THEN 'too_many_fields'
                WHEN datetime IS NULL THEN 'bad_datetime' END AS reason,
           len(fields)::INT AS field_count, raw_line
    FROM ${delivered_lines}
    UNION ALL
    SELECT file_path, NULL,
           CASE WHEN NOT regexp_full_match(file_path, '[^/_]*_[^/_]*/[^/]*\.csv') THEN 'bad_path'
                WHEN file_bytes IS NULL THEN 'unreadable' END,
           NULL, NULL
    FROM log_files
)
WHERE reason IS NOT NULL
