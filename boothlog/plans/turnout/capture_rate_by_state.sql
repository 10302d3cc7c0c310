WITH states AS (
    SELECT turno, uf, count(*) AS sections, count(r.logged_votes) AS sections_with_log,
           coalesce(sum(r.official_votes) FILTER (outcome <> 'no_log'), 0)::BIGINT
               AS official_votes,
           coalesce(sum(r.logged_votes), 0)::BIGINT AS logged_votes,
           coalesce(-sum(difference) FILTER (outcome = 'fewer'), 0)::BIGINT AS missed_votes
    FROM ${reconcile_official_counts} r
    WHERE outcome <> 'no_official'
    GROUP BY turno, uf
)
SELECT *,
       CASE WHEN official_votes > 0 THEN missed_votes / official_votes END AS missed_share,
       CASE WHEN official_votes > 0 THEN 100 * missed_votes <= 3 * official_votes END AS as_expected
FROM states
