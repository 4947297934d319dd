WITH answered AS (
    SELECT date_trunc('week', asked_on)::date AS week_start, uf, municipio_cod_ibge, cep, caller_id,
           count(*) OVER (PARTITION BY week_start, cep) AS code_lookups,
           count(*) OVER (PARTITION BY week_start, uf) AS state_lookups
    FROM (${distinct_requests})
    JOIN (${unified_directory}) USING (cep)
    WHERE asked_at IS NOT NULL
)
SELECT week_start, uf, municipio_cod_ibge, count(*) AS n_lookups, count(DISTINCT cep) AS n_codes,
       count(DISTINCT caller_id) AS n_callers, first(cep ORDER BY code_lookups DESC, cep)
           AS top_cep,
       count(*) / max(state_lookups) AS state_share
FROM answered
GROUP BY ALL
