-- Sections with open or numeric, ordered bounds. `parity` is null where both sides are held.
SELECT log_nu,
       try_cast(coalesce(sec_nu_ini, '0') AS bigint) AS lo,
       try_cast(coalesce(sec_nu_fim, '999999999999') AS bigint) AS hi,
       CASE sec_in_lado WHEN 'P' THEN 0 WHEN 'I' THEN 1 END AS parity
FROM log_num_sec
WHERE coalesce(sec_nu_ini, '0') SIMILAR TO '[0-9]{1,10}'
  AND coalesce(sec_nu_fim, '0') SIMILAR TO '[0-9]{1,10}'
  AND lo <= hi
