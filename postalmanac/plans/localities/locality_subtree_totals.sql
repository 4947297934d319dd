WITH members AS (
    SELECT line[i] AS top, loc_nu, (i - 1)::int AS steps_down
    FROM (${lines_of_ancestors}), unnest(range(1, len(line) + 1)) AS steps(i)
    WHERE loc_nu IN (SELECT loc_nu FROM (${locality_levels}) WHERE status = 'rooted')
)
SELECT top AS loc_nu, count(DISTINCT m.loc_nu) AS n_places, max(steps_down) AS height,
       count(DISTINCT cep) FILTER (steps_down = 0) AS n_own_codes, count(DISTINCT cep) AS n_codes
FROM members m
LEFT JOIN (${coded_rows}) USING (loc_nu)
GROUP BY top
