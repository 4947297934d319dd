WITH all_rows AS (FROM (${release_rows}) SEMI JOIN (${complete_releases}) USING (released_on)),
ranges AS (
    SELECT DISTINCT released_on, table_name, v[1] AS id, v[2] AS cep_ini, v[3] AS cep_fim,
           try_cast(v[2] AS bigint) AS lo, try_cast(v[3] AS bigint) AS hi
    FROM all_rows
    WHERE v[1] IS NOT NULL AND v[2] SIMILAR TO '[0-9]{8}' AND v[3] SIMILAR TO '[0-9]{8}'
      AND v[2] <= v[3]
),
kinds(kind, inner_table, main_table, parent_column, outer_table) AS (VALUES
    ('district', 'log_faixa_bairro', 'log_bairro', 3, 'log_faixa_localidade'),
    ('locality', 'log_faixa_localidade', 'log_localidade', 2, 'log_faixa_uf')
),
paired AS (
    SELECT i.released_on, kind, i.id, i.cep_ini, i.cep_fim, i.lo, i.hi, o.lo AS outer_lo,
           o.hi AS outer_hi,
           max(o.hi) OVER (PARTITION BY i.released_on, kind, i.id, i.lo, i.hi ORDER BY o.lo
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM ranges i
    JOIN kinds ON i.table_name = inner_table
    LEFT JOIN all_rows m
        ON m.released_on = i.released_on AND m.table_name = main_table AND m.v[1] = i.id
    LEFT JOIN ranges o
        ON o.released_on = i.released_on AND o.table_name = outer_table
            AND o.id = m.v[parent_column]
)
SELECT released_on, kind, id::bigint AS owner_id, cep_ini, cep_fim,
       (hi - lo + 1 - sum(if(outer_lo IS NULL, 0, greatest(
           least(hi, outer_hi) - greatest(lo, outer_lo, covered_to + 1) + 1, 0))))::bigint
               AS n_outside,
       count(outer_lo) > 0 AS has_outer
FROM paired
GROUP BY released_on, kind, id, cep_ini, cep_fim, lo, hi
HAVING n_outside > 0
