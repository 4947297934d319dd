WITH faults AS (
    SELECT released_on, is_source, n_rows
    FROM (${release_rule_report})
    JOIN (SELECT DISTINCT table_name, is_source FROM (${declared_columns})) USING (table_name)
    UNION ALL
    SELECT released_on, true, 1 FROM (${release_candidates}) WHERE reason IS NOT NULL
)
SELECT released_on, table_set,
       CASE WHEN NOT is_complete THEN 'missing_files'
            WHEN if(table_set = 'all', is_all_sound, has_sound_sources) THEN 'published'
            ELSE 'broken_rules' END AS outcome,
       CASE WHEN is_complete THEN (
           SELECT coalesce(sum(n_rows), 0)::bigint FROM faults f
           WHERE f.released_on = r.released_on AND (is_source OR table_set = 'all')) END AS n_faults
FROM (${release_rulings}) r, unnest(['unified-cep-only', 'cep-tables', 'all']) AS sets(table_set)
