SELECT lookup_id, asked_at, caller_id, q.cep, d.cep IS NOT NULL AS is_found,
       d.* EXCLUDE (cep, src, src_id)
FROM (${distinct_requests}) q
LEFT JOIN (${unified_directory}) d ON d.cep = q.cep
