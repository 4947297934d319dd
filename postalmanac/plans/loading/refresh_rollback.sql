WITH attempts AS (
    SELECT released_on,
           CASE WHEN NOT is_complete THEN 'missing_files' WHEN has_sound_sources THEN 'published'
                ELSE 'broken_rules' END AS outcome,
           max(if(has_sound_sources, released_on, NULL)) OVER (ORDER BY released_on)
               AS served_release
    FROM (${release_rulings})
)
SELECT a.*, count(cep) AS served_rows, count(DISTINCT municipio_cod_ibge) AS served_municipalities
FROM attempts a
LEFT JOIN (${release_directories}) d ON d.released_on = served_release
GROUP BY ALL
