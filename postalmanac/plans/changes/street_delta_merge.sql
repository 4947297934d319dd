SELECT * EXCLUDE (is_deleted) FROM (${changed_streets}) WHERE NOT is_deleted
