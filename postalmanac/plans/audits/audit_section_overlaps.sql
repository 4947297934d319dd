WITH sections AS (
    SELECT DISTINCT log_nu, loc_nu, ${street_name} ${folded} AS street, lo, hi, parity
    FROM log_logradouro JOIN (${usable_sections}) USING (log_nu)
)
SELECT a.log_nu AS log_a, b.log_nu AS log_b, min(number) AS first_shared
FROM sections a
JOIN sections b ON b.loc_nu = a.loc_nu AND b.street = a.street AND a.log_nu < b.log_nu,
unnest([greatest(a.lo, b.lo), greatest(a.lo, b.lo) + 1]) AS tried(number)
WHERE number <= least(a.hi, b.hi)
  AND coalesce(number % 2 = a.parity, true) AND coalesce(number % 2 = b.parity, true)
GROUP BY ALL
