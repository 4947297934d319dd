WITH official AS (
    SELECT uf, municipio, street AS official_name, min(cep) AS cep
    FROM (${folded_directory})
    WHERE src = 'logradouros'
    GROUP BY ALL
),
nearest AS (
    SELECT address_id, street AS typed_name, official_name, o.cep,
           levenshtein(street, official_name)::int AS n_edits
    FROM (${folded_entries}) JOIN official o USING (uf, municipio)
    WHERE abs(length(street) - length(official_name)) <= 2
    QUALIFY n_edits = min(n_edits) OVER (PARTITION BY address_id)
)
SELECT address_id, typed_name, min(official_name) AS official_name, n_edits, count(*) AS n_tied,
       arg_min(cep, official_name) AS cep
FROM nearest
WHERE n_edits IN (1, 2)
GROUP BY ALL
