-- The size that each of the 17 tables would have in each release, with the release's ruling.
SELECT ruling.*, t.*, coalesce(n_rows, 0) AS n_rows, coalesce(n_codes, 0) AS n_codes
FROM (${release_rulings}) ruling
CROSS JOIN (SELECT DISTINCT table_name, is_cep_table FROM (${loaded_columns})) t
LEFT JOIN (
    SELECT released_on, table_name, count(DISTINCT row_no) AS n_rows,
           count(value) FILTER (column_name = 'cep') AS n_codes
    FROM (${loaded_cells})
    GROUP BY ALL
) USING (released_on, table_name)
