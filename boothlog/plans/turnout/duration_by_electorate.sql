WITH traits AS (
    SELECT section_id, voters, 'elderly' AS trait, age_band IN ('60-74', '75+') AS has_trait
    FROM electorate_profile
    UNION ALL
    SELECT section_id, voters, 'low_schooling', schooling IN ('none', 'basic')
    FROM electorate_profile
), bands AS (
    SELECT section_id, trait,
           least(10 * coalesce(sum(voters) FILTER (has_trait), 0) // sum(voters), 9)::INT
               AS share_band
    FROM traits GROUP BY section_id, trait HAVING sum(voters) > 0
)
SELECT NR_TURNO, trait, share_band, count(*) AS sections, sum(s.votes)::BIGINT AS votes,
       sum(s.mean_voto * s.votes) / sum(s.votes) AS mean_voto,
       sum(manual_votes) / nullif(sum(biometric_votes), 0) AS manual_rate
FROM ${section_summary} s
JOIN polling_sections p ON p.uf = SG_UF AND p.zona = NR_ZONA AND p.secao = NR_SECAO
JOIN bands USING (section_id)
WHERE NR_TURNO IS NOT NULL
GROUP BY ALL
