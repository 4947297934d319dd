WITH ranges AS (${usable_locality_ranges}),
granted AS (
    SELECT loc_nu, loc_cep_ini, loc_cep_fim FROM ranges
    UNION
    SELECT l.loc_nu, loc_cep_ini, loc_cep_fim
    FROM log_localidade l JOIN ranges r ON r.loc_nu = l.loc_nu_sub
)
SELECT table_name, row_id, loc_nu, cep,
       CASE WHEN cep NOT SIMILAR TO '[0-9]{8}' THEN 'malformed'
            WHEN count(loc_cep_ini) = 0 THEN 'no_range'
            WHEN NOT bool_or(cep BETWEEN loc_cep_ini AND loc_cep_fim) THEN 'outside' END AS problem
FROM (${coded_rows})
LEFT JOIN granted USING (loc_nu)
WHERE loc_nu IS NOT NULL AND cep IS NOT NULL
GROUP BY table_name, row_id, loc_nu, cep
HAVING problem IS NOT NULL
