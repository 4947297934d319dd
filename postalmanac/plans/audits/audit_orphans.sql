WITH cells AS (${staged_cells})
SELECT table_name, column_name, value::bigint AS missing_id, target_table, count(*) AS n_rows,
       min(row_id) AS first_row_id
FROM cells c
WHERE target_table IS NOT NULL AND value IS NOT NULL
  AND NOT EXISTS (FROM cells t WHERE t.table_name = c.target_table AND t.row_id::varchar = c.value)
GROUP BY ALL
