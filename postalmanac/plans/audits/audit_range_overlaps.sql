WITH ranges AS (FROM (${usable_locality_ranges}) WHERE loc_tipo_faixa = 'T')
SELECT DISTINCT a.loc_nu AS loc_a, b.loc_nu AS loc_b,
       greatest(a.loc_cep_ini, b.loc_cep_ini) AS shared_ini,
       least(a.loc_cep_fim, b.loc_cep_fim) AS shared_fim,
       least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS n_shared
FROM ranges a
JOIN ranges b ON a.lo <= b.hi AND b.lo <= a.hi
WHERE a.loc_nu < b.loc_nu
