-- The releases that have a file for every table, each with the next such release.
SELECT released_on, lead(released_on) OVER (ORDER BY released_on) AS next_release
FROM (${release_files})
GROUP BY released_on
HAVING count(DISTINCT table_name) = 16
