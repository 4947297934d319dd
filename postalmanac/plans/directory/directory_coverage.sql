SELECT CASE grouping(uf, municipio_cod_ibge) WHEN 0 THEN 'municipality' WHEN 1 THEN 'state'
            ELSE 'country' END AS area_level,
       uf, municipio_cod_ibge,
       count(*) AS n_codes,
       count(*) FILTER (src = 'logradouros') AS n_street_codes,
       count(DISTINCT (uf, municipio_cod_ibge, logradouro))
           FILTER (src = 'logradouros' AND logradouro IS NOT NULL) AS n_streets,
       count(DISTINCT (uf, municipio_cod_ibge, bairro)) FILTER (bairro IS NOT NULL) AS n_districts,
       min(cep) AS min_cep, max(cep) AS max_cep
FROM (${unified_directory})
GROUP BY ROLLUP (uf, municipio_cod_ibge)
