SELECT cep, logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome, src, src_id
FROM (
    SELECT *, 'logradouros' AS src FROM (${source_streets})
    UNION ALL BY NAME SELECT *, 'localidades' AS src FROM (${source_localities})
    UNION ALL BY NAME SELECT *, 'subordinadas' AS src FROM (${source_subordinate_localities})
    UNION ALL BY NAME SELECT *, 'cpc' AS src FROM (${source_community_boxes})
    UNION ALL BY NAME SELECT *, 'grandes_usuarios' AS src FROM (${source_large_users})
    UNION ALL BY NAME SELECT *, 'unidades_operacionais' AS src FROM (${source_operational_units})
)
