SELECT cep, row_number() OVER (ORDER BY count(*) DESC, cep)::int AS place, count(*) AS n_lookups,
       count(DISTINCT caller_id) AS n_callers, max(asked_at) AS last_asked_at,
       CASE WHEN cep IN (SELECT cep FROM (${unified_candidates})) THEN 'rejected'
            WHEN cep IN (SELECT cep FROM (${coded_rows})) THEN 'dropped'
            ELSE 'unknown' END AS cause
FROM (${distinct_requests})
ANTI JOIN (${unified_directory}) USING (cep)
WHERE is_well_formed
GROUP BY cep
QUALIFY place <= 100
