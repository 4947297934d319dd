SELECT released_on, table_name, count(*) AS n_lines, count(*) FILTER (n_faults = 0) AS n_stored,
       count(*) FILTER (n_faults > 0) AS n_quarantined
FROM (
    SELECT released_on, table_name, line_id,
           count(*) FILTER ((value IS NULL AND (is_required OR raw_value IS NOT NULL))
                            OR length(value) > max_length
                            OR NOT list_contains(allowed, value)) AS n_faults
    FROM (${release_cells})
    GROUP BY ALL
)
GROUP BY ALL
