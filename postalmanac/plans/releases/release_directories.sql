-- The directory of each complete release, with the seven address columns also as one value.
SELECT * EXCLUDE (reason),
       [logradouro, complemento, bairro, municipio, municipio_cod_ibge::varchar, uf, nome]
           AS address
FROM (${release_candidates})
WHERE reason IS NULL
