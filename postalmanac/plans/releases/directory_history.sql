WITH numbered AS (
    SELECT *, release_no - row_number() OVER (PARTITION BY cep, address ORDER BY released_on) AS run
    FROM (${release_directories})
    JOIN (SELECT *, row_number() OVER (ORDER BY released_on) AS release_no
          FROM (${complete_releases})) USING (released_on)
)
SELECT cep, min(released_on) AS valid_from, last(next_release ORDER BY released_on) AS valid_to,
       row_number() OVER (PARTITION BY cep ORDER BY min(released_on))::int AS version_no,
       logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome
FROM numbered
GROUP BY cep, run, logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome
