WITH merged AS (${street_delta_merge}),
old AS (SELECT * EXCLUDE (src, src_id) FROM (${unified_directory})),
new AS (
    WITH log_logradouro AS (FROM merged) SELECT * EXCLUDE (src, src_id) FROM (${unified_directory})
)
SELECT cep, if(cep IN (SELECT cep FROM old), 'update', 'insert') AS row_action, * EXCLUDE (cep)
FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT cep, 'delete', * EXCLUDE (cep) FROM old ANTI JOIN new USING (cep)
