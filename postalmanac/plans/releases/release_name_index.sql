WITH names AS (
    SELECT released_on,
           CASE WHEN table_name IN ('log_localidade', 'log_var_loc') THEN 'locality'
                WHEN table_name IN ('log_bairro', 'log_var_bai') THEN 'district'
                WHEN table_name IN ('log_logradouro', 'log_var_log') THEN 'street' END AS kind,
           try_cast(v[1] AS bigint) AS entity_id,
           (CASE table_name
                WHEN 'log_bairro' THEN v[4]
                WHEN 'log_logradouro' THEN if(v[10] = 'S', v[9] || ' ' || v[6], v[6])
                WHEN 'log_var_log' THEN coalesce(v[3] || ' ', '') || v[4]
                ELSE v[3] END) ${folded} AS search_name,
           table_name NOT LIKE 'log_var_%' AS is_main
    FROM (${release_rows})
    SEMI JOIN (${complete_releases}) USING (released_on)
)
SELECT released_on, kind, entity_id, search_name, bool_or(is_main) AS is_official,
       count(*) OVER (PARTITION BY released_on, kind, search_name) AS n_entities
FROM names
SEMI JOIN (FROM names WHERE is_main) USING (released_on, kind, entity_id)
WHERE search_name IS NOT NULL
GROUP BY released_on, kind, entity_id, search_name
