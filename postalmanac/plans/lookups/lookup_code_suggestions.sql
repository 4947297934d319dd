WITH asked AS (
    SELECT cep, count(*) AS n_lookups FROM (${distinct_requests}) WHERE is_well_formed GROUP BY cep
),
directory AS (${unified_directory}),
missing AS (SELECT cep FROM asked ANTI JOIN directory USING (cep)),
slips AS (
    SELECT cep, cep[:i - 1] || digit || cep[i + 1:] AS suggested_cep, 'digit' AS slip
    FROM missing, range(1, 9) AS places(i), range(10) AS digits(digit)
    UNION ALL
    SELECT cep, cep[:i - 1] || cep[i + 1] || cep[i] || cep[i + 2:], 'swap'
    FROM missing, range(1, 8) AS places(i)
)
SELECT s.cep, suggested_cep,
       row_number() OVER (PARTITION BY s.cep
           ORDER BY coalesce(a.n_lookups, 0) DESC, suggested_cep)::int
           AS place,
       slip, coalesce(a.n_lookups, 0) AS n_lookups
FROM slips s
JOIN directory d ON d.cep = suggested_cep
LEFT JOIN asked a ON a.cep = suggested_cep
QUALIFY place <= 3
