SELECT *, to_json(address)::varchar AS address_json
FROM (SELECT * EXCLUDE (src, src_id) FROM (${unified_directory})) address
