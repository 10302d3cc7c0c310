-- The non-blank lines of the delivered logs. In ISO-8859-1 each byte is its own code point.
WITH decoded AS (
    SELECT file_path, regexp_split_to_array(
               array_to_string(
                   [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')],
                   ''),
               '\r\n|\n|\r') AS lines
    FROM log_files
    WHERE regexp_full_match(file_path, '[^/_]*_[^/_]*/[^/]*\.csv')
), lines AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_line
    FROM decoded
), split AS (
    SELECT *, string_split(raw_line, chr(9)) AS fields,
           try_strptime(fields[1], '%d/%m/%Y %H:%M:%S') AS parsed
    FROM lines
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
)
SELECT file_path, line_no, raw_line, fields,
       CASE WHEN year(parsed) > 0 AND strftime(parsed, '%d/%m/%Y %H:%M:%S') = fields[1]
            THEN parsed END AS datetime
FROM split
