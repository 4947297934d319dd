-- Each address entry once, folded, with its normal code and its house number.
SELECT DISTINCT address_id,
       (replace(cep_text, '-', '')) ${stripped} AS cep,
       (e.uf) ${folded} AS uf,
       (e.municipio) ${folded} AS municipio,
       (e.bairro) ${folded} AS bairro,
       (regexp_extract(endereco, '^[^,]*')) ${folded} AS street,
       try_cast(regexp_extract((substr(endereco, nullif(instr(endereco, ','), 0) + 1)) ${stripped},
                               '^([0-9]{1,9})([^0-9]|$)', 1) AS bigint) AS number
FROM address_entries e
