SELECT cep, logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome,
       valid_to IS NULL AS is_active,
       min(valid_from) OVER (PARTITION BY cep) AS first_seen,
       coalesce(valid_to, valid_from) AS last_changed
FROM (${directory_history})
QUALIFY version_no = max(version_no) OVER (PARTITION BY cep)
