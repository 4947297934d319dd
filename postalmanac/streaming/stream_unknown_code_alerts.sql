SELECT cep, asked_on, list(first_at ORDER BY first_at)[3] AS alert_at, count(*) AS n_callers,
       sum(n_lookups)::bigint AS n_lookups
FROM (
    SELECT cep, asked_on, caller_id, min(asked_at) AS first_at, count(*) AS n_lookups
    FROM (${distinct_requests})
    ANTI JOIN (${unified_directory}) USING (cep)
    WHERE asked_at IS NOT NULL AND caller_id IS NOT NULL AND is_well_formed
    GROUP BY ALL
)
GROUP BY cep, asked_on
HAVING count(*) >= 3
