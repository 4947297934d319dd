SELECT line_id, table_name, len(fields)::int AS n_fields, fields AS field_values
FROM (${release_fields})
