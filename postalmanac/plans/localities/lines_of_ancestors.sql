-- Each place with its parent, its own code, and the ids met on the way up, itself first. The line
-- ends at a root, at an id without a row, or with the first id that is met again.
WITH RECURSIVE places AS (
    SELECT loc_nu, min(loc_nu_sub) AS parent_nu, min(mun_nu) AS own_code
    FROM log_localidade GROUP BY loc_nu
),
walks AS (
    SELECT loc_nu, [loc_nu] AS line FROM places
    UNION ALL
    SELECT w.loc_nu, list_append(line, p.parent_nu)
    FROM walks w JOIN places p ON p.loc_nu = line[-1]
    WHERE p.parent_nu IS NOT NULL AND list_unique(line) = len(line)
)
SELECT * FROM places JOIN walks USING (loc_nu)
QUALIFY len(line) = max(len(line)) OVER (PARTITION BY loc_nu)
