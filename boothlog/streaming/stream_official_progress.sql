SELECT uf, turno, count(votes_counted) AS sections_reported, sections_total,
       count(votes_counted) / sections_total AS reported_share,
       coalesce(sum(votes_counted), 0)::BIGINT AS official_votes
FROM ${current_official_counts}
JOIN (SELECT *, count(*) OVER (PARTITION BY uf) AS sections_total FROM polling_sections)
    USING (section_id)
GROUP BY uf, turno, sections_total
