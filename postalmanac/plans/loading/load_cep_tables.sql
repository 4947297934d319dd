SELECT table_name, uf, count(*) AS n_rows, count(cep) AS n_codes, min(cep) AS min_cep,
       max(cep) AS max_cep
FROM (
    SELECT table_name, row_no, max(value) FILTER (column_name IN ('ufe_sg', 'uf')) AS uf,
           max(value) FILTER (column_name = 'cep') AS cep
    FROM (${loaded_cells})
    WHERE release_no = 1 AND has_sound_sources AND is_cep_table
    GROUP BY ALL
)
GROUP BY ALL
