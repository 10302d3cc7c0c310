SELECT section_id, turno, report_id, votes_counted, published_at,
       count(*) OVER (PARTITION BY section_id, turno) AS reports
FROM (SELECT DISTINCT * FROM official_counts)
QUALIFY row_number() OVER (
    PARTITION BY section_id, turno ORDER BY published_at DESC, report_id DESC) = 1
