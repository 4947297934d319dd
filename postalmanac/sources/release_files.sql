-- The archive rows of files that belong to a table.
SELECT *
FROM release_lines
JOIN (SELECT DISTINCT table_name, file_pattern FROM (${declared_columns}))
    ON file_name GLOB file_pattern
