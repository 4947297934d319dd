WITH dated AS (
    SELECT lookup_id, cep,
           (SELECT max(released_on) FROM (${complete_releases}) WHERE released_on <= asked_on)
               AS current_release
    FROM (${distinct_requests})
)
SELECT lookup_id, current_release AS released_on, q.cep, d.cep IS NOT NULL AS is_found,
       logradouro, bairro, municipio, municipio_cod_ibge, uf
FROM dated q
LEFT JOIN (${release_directories}) d ON d.released_on = current_release AND d.cep = q.cep
