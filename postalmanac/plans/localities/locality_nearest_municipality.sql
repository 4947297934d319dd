WITH places AS (${lines_of_ancestors}),
found AS (
    SELECT p.loc_nu, a.own_code AS municipio_cod_ibge, a.loc_nu AS from_loc_nu, (i - 1)::int AS hops
    FROM places p, unnest(range(1, len(p.line) + 1)) AS steps(i), places a
    WHERE a.loc_nu = p.line[i] AND a.own_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.loc_nu ORDER BY hops != 1, hops) = 1
)
SELECT loc_nu, municipio_cod_ibge, from_loc_nu, hops FROM places LEFT JOIN found USING (loc_nu)
