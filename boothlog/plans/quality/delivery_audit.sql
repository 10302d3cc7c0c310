SELECT file_path, octet_length(file_bytes) AS byte_count,
       CASE WHEN file_bytes IS NULL THEN NULL
            WHEN regexp_full_match(hex(file_bytes), '([0-7].)*') THEN 'ascii'
            WHEN try(decode(file_bytes)) IS NOT NULL THEN 'utf8' ELSE 'latin1' END AS charset,
       regexp_matches(hex(file_bytes), '^(..)*0D0A') AS has_crlf,
       right(hex(file_bytes), 2) NOT IN ('', '0A', '0D') AS cut_ending,
       CASE WHEN byte_count > 0
            THEN nullif(min(file_path) OVER (PARTITION BY file_bytes), file_path) END AS copy_of
FROM log_files
