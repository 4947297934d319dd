WITH ranges AS (
    SELECT DISTINCT loc_nu, loc_cep_ini, loc_cep_fim, lo, hi
    FROM (${usable_locality_ranges}) WHERE loc_tipo_faixa = 'T'
),
used AS (
    SELECT DISTINCT try_cast(cep AS bigint) AS stop FROM (${coded_rows})
        WHERE cep SIMILAR TO '[0-9]{8}'
),
-- A run of free codes, empty or not, ends before each used code and at the end of the range.
runs AS (
    SELECT *, lag(stop + 1, 1, lo) OVER (PARTITION BY loc_nu, lo, hi ORDER BY stop) AS start
    FROM (FROM ranges JOIN used ON stop BETWEEN lo AND hi UNION ALL SELECT *, hi + 1 FROM ranges)
)
SELECT loc_nu, loc_cep_ini, loc_cep_fim, count(*) - 1 AS n_used,
       sum(stop - start)::bigint AS n_free, max(stop - start) AS longest_free,
       printf('%08d', first(start ORDER BY start - stop, start) FILTER (stop > start)) AS free_ini
FROM runs
GROUP BY ALL
