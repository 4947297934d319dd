SELECT table_name, row_id, column_name,
       CASE WHEN value IS NULL AND is_required THEN 'required'
            WHEN length(value) > max_length THEN 'length'
            WHEN NOT list_contains(allowed, value) THEN 'domain' END AS rule_name,
       value AS bad_value
FROM (${staged_cells})
WHERE rule_name IS NOT NULL
