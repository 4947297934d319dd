WITH ranges AS (
    SELECT released_on, table_name, try_cast(v[1] AS bigint) AS owner_id,
           if(v[2] SIMILAR TO '[+-]?[0-9]+', try_cast(v[2] AS bigint), NULL) AS lo,
           if(v[3] SIMILAR TO '[+-]?[0-9]+', try_cast(v[3] AS bigint), NULL) AS hi,
           coalesce(0 <= lo AND lo <= hi AND hi <= 999999, false) AS is_good
    FROM (${release_rows})
    WHERE table_name IN ('log_faixa_cpc', 'log_faixa_uop') AND v[1] IS NOT NULL
),
boxes AS (
    SELECT released_on, table_name, owner_id, box, count(*) AS n_ranges
    FROM (SELECT *, unnest(generate_series(lo, hi)) AS box FROM ranges WHERE is_good)
    GROUP BY ALL
)
SELECT released_on, table_name, owner_id, count(*) FILTER (is_good) AS n_good,
       count(*) FILTER (NOT is_good) AS n_bad, count(box) AS n_boxes,
       count(*) FILTER (n_ranges > 1) AS n_doubled
FROM (FROM ranges UNION ALL BY NAME FROM boxes)
GROUP BY ALL
