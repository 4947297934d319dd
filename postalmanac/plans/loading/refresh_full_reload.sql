WITH sound AS (FROM (${release_rulings}) WHERE is_all_sound AND release_no <= 2),
records AS (
    SELECT table_name, release_no, row_no, list(value ORDER BY ordinal) AS v
    FROM (${loaded_cells})
    WHERE is_all_sound
    GROUP BY ALL
),
presence AS (
    SELECT table_name, v, bool_or(release_no = 1) AS is_before,
           bool_or(release_no IS NOT DISTINCT FROM (SELECT max(release_no) FROM sound)) AS is_after
    FROM records
    GROUP BY ALL
)
SELECT table_name, count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (is_before AND NOT is_after) AS rows_removed,
       count(*) FILTER (is_after AND NOT is_before) AS rows_added
FROM (SELECT DISTINCT table_name FROM (${loaded_columns}))
LEFT JOIN presence USING (table_name)
GROUP BY table_name
