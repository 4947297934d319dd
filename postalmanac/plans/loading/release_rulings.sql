-- For each release, whether it is complete, and sound for the source tables or for all tables.
WITH broken AS (
    SELECT released_on, is_source
    FROM (${release_rule_report}) JOIN (${declared_columns}) USING (table_name)
    UNION
    SELECT released_on, true FROM (${release_candidates}) WHERE reason IS NOT NULL
)
SELECT released_on, row_number() OVER (ORDER BY released_on) AS release_no, is_complete,
       is_complete AND released_on NOT IN (SELECT released_on FROM broken WHERE is_source)
           AS has_sound_sources,
       is_complete AND released_on NOT IN (SELECT released_on FROM broken) AS is_all_sound
FROM (
    SELECT released_on, released_on IN (SELECT released_on FROM (${complete_releases}))
        AS is_complete
    FROM (SELECT DISTINCT released_on FROM release_lines)
)
