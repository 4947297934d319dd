-- Every value of the 17 tables that a load of each release would write, with the release's ruling.
SELECT *
FROM (
    SELECT released_on, table_name, is_source AS is_cep_table, line_id AS row_no, column_name,
           ordinal, value
    FROM (${release_cells})
    UNION ALL
    SELECT released_on, 'cep_unificado', true, row_no,
           unnest(['cep', 'logradouro', 'complemento', 'bairro', 'municipio', 'municipio_cod_ibge',
                   'uf', 'nome']),
           unnest(range(1, 9)),
           unnest([cep] || address)
    FROM (SELECT *, row_number() OVER () AS row_no FROM (${release_directories}))
)
JOIN (${release_rulings}) USING (released_on)
