SELECT released_on, table_name, file_pattern, count(DISTINCT file_name) AS n_files,
       count(line_bytes) AS n_lines,
       min(count(file_name)) OVER (PARTITION BY released_on) > 0 AS is_complete
FROM (SELECT DISTINCT released_on FROM release_lines)
CROSS JOIN (SELECT DISTINCT table_name, file_pattern FROM (${declared_columns}))
LEFT JOIN (${release_files}) USING (released_on, table_name, file_pattern)
GROUP BY released_on, table_name, file_pattern
