SELECT line_id, column_name, released_on, table_name, raw_value
FROM (${release_cells})
WHERE raw_value IS NOT NULL AND value IS NULL
