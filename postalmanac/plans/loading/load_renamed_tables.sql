WITH names AS (
    SELECT DISTINCT table_name,
           CASE table_name WHEN 'cep_unificado' THEN 'postal_codes'
               WHEN 'log_localidade' THEN 'places'
                WHEN 'log_logradouro' THEN 'streets' ELSE table_name END AS stored_name
    FROM (${loaded_columns})
)
SELECT table_name AS original_name, stored_name, n_rows,
       (SELECT string_agg(DISTINCT n.stored_name, ',' ORDER BY n.stored_name)
        FROM (${loaded_columns}) c JOIN names n ON n.table_name = c.target_table
        WHERE c.table_name = t.table_name) AS refers_to
FROM (${loaded_tables}) t
JOIN names USING (table_name)
WHERE release_no = 1 AND has_sound_sources AND is_cep_table
