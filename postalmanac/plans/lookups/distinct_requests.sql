-- Each lookup once, with its normal code.
SELECT DISTINCT lookup_id, asked_at, caller_id,
       timezone('UTC', asked_at)::date AS asked_on,
       (replace(cep_text, '-', '')) ${stripped} AS cep,
       coalesce(cep SIMILAR TO '[0-9]{8}', false) AS is_well_formed
FROM cep_lookups
