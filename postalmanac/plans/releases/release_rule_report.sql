WITH RECURSIVE cells AS (${release_cells}),
localities AS (
    SELECT released_on, line_id,
           max(value) FILTER (column_name = 'loc_nu')::bigint AS loc_nu,
           max(value) FILTER (column_name = 'loc_nu_sub')::bigint AS loc_nu_sub
    FROM cells WHERE table_name = 'log_localidade' GROUP BY ALL
),
parents AS (SELECT released_on, loc_nu, min(loc_nu_sub) AS above FROM localities GROUP BY ALL),
ancestors AS (
    SELECT * FROM parents
    UNION
    SELECT a.released_on, a.loc_nu, p.above
    FROM ancestors a JOIN parents p ON p.released_on = a.released_on AND p.loc_nu = a.above
),
keys AS (
    SELECT released_on, table_name, line_id, string_agg(column_name, ',' ORDER BY ordinal) AS names,
           list(value ORDER BY ordinal) AS key
    FROM cells WHERE is_key GROUP BY ALL HAVING count(value) = count(*)
),
offences AS (
    SELECT released_on, table_name,
           CASE WHEN raw_value IS NULL THEN if(is_required, 'required', NULL)
                WHEN value IS NULL THEN 'integer'
                WHEN length(value) > max_length THEN 'length'
                WHEN NOT list_contains(allowed, value) THEN 'domain' END AS rule_name,
           column_name
    FROM cells
    UNION ALL
    SELECT released_on, table_name, 'reference', column_name
    FROM cells c
    WHERE target_table IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
        FROM cells t
        WHERE t.released_on = c.released_on AND t.table_name = c.target_table AND t.ordinal = 1
          AND t.value = c.value)
    UNION ALL
    SELECT released_on, table_name, 'key', names
    FROM keys QUALIFY count(*) OVER (PARTITION BY released_on, table_name, key) > 1
    UNION ALL
    SELECT released_on, 'log_localidade', 'cycle', 'loc_nu_sub'
    FROM localities SEMI JOIN (FROM ancestors WHERE above = loc_nu) USING (released_on, loc_nu)
)
SELECT *, count(*) AS n_rows FROM offences WHERE rule_name IS NOT NULL GROUP BY ALL
