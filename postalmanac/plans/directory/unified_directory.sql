SELECT * EXCLUDE (reason) FROM (${vetted_candidates}) WHERE reason IS NULL
