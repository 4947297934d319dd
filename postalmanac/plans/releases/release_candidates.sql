-- The vetted candidates of each complete release.
WITH all_rows AS (${release_rows})
SELECT edition.released_on, vetted.*
FROM (${complete_releases}) edition,
LATERAL (${release_source_tables} SELECT * FROM (${vetted_candidates})) vetted
