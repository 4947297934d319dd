SELECT cep, count(*) AS n_rows, count(DISTINCT (src, src_id)) AS n_owners,
       count(DISTINCT (logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome))
           AS n_addresses,
       string_agg(DISTINCT src, ',' ORDER BY src) AS sources
FROM (${unified_candidates})
WHERE cep IS NOT NULL
GROUP BY cep
HAVING count(*) > 1
