SELECT line AS src, count(src) AS n_rows, count(DISTINCT cep) AS n_codes,
       count(src) - count(reason) AS n_published, count(reason) AS n_rejected
FROM unnest(['logradouros', 'localidades', 'subordinadas', 'cpc', 'grandes_usuarios',
             'unidades_operacionais', 'total']) AS report(line)
LEFT JOIN (${vetted_candidates}) ON line IN (src, 'total')
GROUP BY line
