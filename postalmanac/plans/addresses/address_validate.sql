SELECT address_id, cep,
       CASE WHEN coalesce(cep, '') = '' THEN 'no_code' WHEN src IS NULL THEN 'unknown_code'
            WHEN false IN (uf_ok, municipio_ok, bairro_ok, street_ok) THEN 'mismatch'
            ELSE 'ok' END AS status,
       uf_ok, municipio_ok, bairro_ok, street_ok
FROM (
    SELECT address_id, cep, src, e.uf = d.uf AS uf_ok, e.municipio = d.municipio AS municipio_ok,
           e.bairro = d.bairro AS bairro_ok, e.street = d.street AS street_ok
    FROM (${folded_entries}) e
    LEFT JOIN (${folded_directory}) d USING (cep)
)
