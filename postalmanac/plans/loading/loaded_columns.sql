-- The columns of the 17 tables.
SELECT table_name, is_source AS is_cep_table, column_name, ordinal, target_table
FROM (${declared_columns})
UNION ALL
SELECT 'cep_unificado', true,
       unnest(['cep', 'logradouro', 'complemento', 'bairro', 'municipio', 'municipio_cod_ibge',
               'uf', 'nome']),
       unnest(range(1, 9))::int, NULL
