SELECT line_id, released_on, file_name, table_name, len(fields)::int AS n_fields, n_columns,
       CASE WHEN len(fields) = 1 AND fields[1] IS NULL THEN 'blank'
            WHEN len(fields) < n_columns THEN 'short' ELSE 'long' END AS problem,
       list_count(fields[n_columns + 1:])::int AS n_lost
FROM (${release_fields})
JOIN (SELECT table_name, count(*)::int AS n_columns FROM (${declared_columns}) GROUP BY ALL)
    USING (table_name)
WHERE len(fields) != n_columns
