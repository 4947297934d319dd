-- Every line as the list `v` of the values that it is read as.
SELECT line_id, released_on, file_name, table_name, list(value ORDER BY ordinal) AS v
FROM (${release_cells})
GROUP BY ALL
