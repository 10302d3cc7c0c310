SELECT NR_TURNO, p.municipio, municipio_name, region_name, count(*) AS sections,
       sum(s.votes)::BIGINT AS votes, sum(p.registered_voters)::BIGINT AS registered_voters,
       sum(s.votes) / sum(p.registered_voters) AS turnout
FROM ${section_summary} s
JOIN polling_sections p ON p.uf = SG_UF AND p.zona = NR_ZONA AND p.secao = NR_SECAO
LEFT JOIN municipalities m ON m.municipio = p.municipio
WHERE NR_TURNO IS NOT NULL AND p.registered_voters > 0
GROUP BY ALL
