-- The code ranges of localities with well-formed, ordered bounds, also as numbers.
SELECT *, try_cast(loc_cep_ini AS bigint) AS lo, try_cast(loc_cep_fim AS bigint) AS hi
FROM log_faixa_localidade
WHERE loc_cep_ini SIMILAR TO '[0-9]{8}' AND loc_cep_fim SIMILAR TO '[0-9]{8}'
  AND loc_cep_ini <= loc_cep_fim
