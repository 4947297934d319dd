WITH requests AS (${distinct_requests}),
directory AS (${unified_directory}),
narrowest AS (
    SELECT cep, first(loc_nu ORDER BY hi - lo, loc_nu) AS range_loc_nu
    FROM (SELECT cep FROM requests WHERE is_well_formed EXCEPT SELECT cep FROM directory)
    JOIN (${usable_locality_ranges}) ON cep BETWEEN loc_cep_ini AND loc_cep_fim
    WHERE loc_tipo_faixa = 'T'
    GROUP BY cep
)
SELECT lookup_id, q.cep,
       CASE WHEN d.cep IS NOT NULL THEN 'code' WHEN NOT is_well_formed THEN 'malformed'
            WHEN range_loc_nu IS NOT NULL THEN 'range' ELSE 'none' END AS match_level,
       range_loc_nu,
       coalesce(d.municipio_cod_ibge,
                (SELECT min(mun_nu) FROM log_localidade WHERE loc_nu = range_loc_nu))
           AS municipio_cod_ibge
FROM requests q
LEFT JOIN directory d ON d.cep = q.cep
LEFT JOIN narrowest n ON n.cep = q.cep
