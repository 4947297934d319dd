WITH directories AS (${release_directories}),
releases AS (${complete_releases}),
oldest AS (FROM directories WHERE released_on = (SELECT min(released_on) FROM releases)),
newest AS (FROM directories WHERE released_on = (SELECT max(released_on) FROM releases))
SELECT address_id, e.cep,
       CASE WHEN n.cep IS NULL THEN 'withdrawn'
            WHEN (n.uf, n.municipio_cod_ibge) IS DISTINCT FROM (o.uf, o.municipio_cod_ibge)
                THEN 'moved'
            WHEN (n.logradouro, n.bairro, n.municipio)
                IS DISTINCT FROM (o.logradouro, o.bairro, o.municipio) THEN 'renamed' END AS impact,
       coalesce(n.cep, (SELECT min(cep) FROM newest WHERE src = o.src AND src_id = o.src_id))
           AS new_cep
FROM (${folded_entries}) e
JOIN oldest o ON o.cep = e.cep
LEFT JOIN newest n ON n.cep = e.cep
WHERE impact IS NOT NULL
