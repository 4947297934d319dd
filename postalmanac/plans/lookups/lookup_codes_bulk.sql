SELECT lookup_id, q.cep, d.cep IS NOT NULL AS is_found, d.* EXCLUDE (cep, src, src_id)
FROM (SELECT lookup_id, (replace(cep_text, '-', '')) ${stripped} AS cep FROM cep_lookups) q
LEFT JOIN (${unified_directory}) d ON d.cep = q.cep
