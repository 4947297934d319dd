SELECT phase, table_name, phase != 'stopped' AND loaded.n_rows IS NOT NULL AS is_visible,
       if(is_visible, loaded.n_rows, 0) AS n_rows
FROM unnest(['stopped', 'restarted', 'repeated']) AS runs(phase)
CROSS JOIN (SELECT DISTINCT table_name FROM (${loaded_columns}) WHERE is_cep_table)
LEFT JOIN (${load_into_database}) loaded USING (table_name)
