SELECT timezone('UTC', date_trunc('hour', timezone('UTC', asked_at))) AS hour_start,
       count(*) AS n_lookups, count(src) AS n_found,
       count(*) FILTER (src IS NULL AND is_well_formed) AS n_unknown,
       count(*) FILTER (src IS NULL AND NOT is_well_formed) AS n_malformed,
       count(src) / count(*) AS hit_rate
FROM (${distinct_requests})
LEFT JOIN (${unified_directory}) USING (cep)
WHERE asked_at IS NOT NULL
GROUP BY ALL
