WITH trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY loc_nu, name) AS size
    FROM (
        SELECT DISTINCT loc_nu, name, substr(name, i, 3) AS trigram
        FROM (SELECT loc_nu, (log_no) ${folded} AS name FROM log_logradouro),
        unnest(range(1, length(name) - 1)) AS places(i)
        WHERE length(name) >= 8
    )
)
SELECT loc_nu, a.name AS name_a, b.name AS name_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a
JOIN trigrams b USING (loc_nu, trigram)
WHERE a.name < b.name
GROUP BY loc_nu, a.name, b.name, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
