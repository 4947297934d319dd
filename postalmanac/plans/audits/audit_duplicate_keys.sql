SELECT table_name, array_to_string(key, '@') AS key_value, count(*) AS n_rows,
       count(DISTINCT v) AS n_versions
FROM (
    SELECT table_name, row_no, v, list(value ORDER BY ordinal) AS key
    FROM (${staged_cells})
    WHERE is_key
    GROUP BY ALL
    HAVING count(value) = count(*)
)
GROUP BY table_name, key
HAVING count(*) > 1
