SELECT * FROM (${vetted_candidates}) WHERE reason IS NOT NULL
