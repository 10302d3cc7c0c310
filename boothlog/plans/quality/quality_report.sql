SELECT *, violations = 0 AS passed
FROM (
    SELECT 'votes_per_section' AS check_name, count(*) AS violations
    FROM ${check_votes_per_section} WHERE NOT passed
    UNION ALL SELECT 'time_bound', count(*) FROM ${check_time_bound} WHERE NOT passed
    UNION ALL SELECT 'one_marker_per_vote', count(*) FROM ${check_one_marker_per_vote}
    UNION ALL SELECT 'round_attributed', count(*) FROM ${unattributed_rows}
)
