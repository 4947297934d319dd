WITH entries AS (${folded_entries}),
directory AS (${folded_directory}),
sections AS (${usable_sections}),
options AS (
    SELECT address_id, d.cep, 'street' AS match_level, if(e.bairro = d.bairro, 1, 2) AS rank
    FROM entries e JOIN directory d USING (uf, municipio, street)
    WHERE src = 'logradouros' AND (
        number IS NULL
        OR NOT EXISTS (FROM sections WHERE log_nu = src_id)
        OR EXISTS (FROM sections WHERE log_nu = src_id AND number BETWEEN lo AND hi
                                   AND coalesce(number % 2 = parity, true)))
    UNION ALL
    SELECT address_id, d.cep, 'locality', 3
    FROM entries e JOIN directory d USING (uf, municipio)
    WHERE src = 'localidades'
)
SELECT address_id, coalesce(min(match_level), 'none') AS match_level, count(o.cep) AS n_options,
       if(n_options = 1, min(o.cep), NULL) AS cep
FROM entries
LEFT JOIN (FROM options QUALIFY rank = min(rank) OVER (PARTITION BY address_id)) o
    USING (address_id)
GROUP BY address_id
