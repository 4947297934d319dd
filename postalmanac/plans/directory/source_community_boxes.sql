SELECT b.cpc_nu AS src_id, b.cep,
       (regexp_extract(cpc_endereco, '^[^,]*')) ${stripped} AS logradouro,
       (substr(cpc_endereco, nullif(instr(cpc_endereco, ','), 0) + 1)) ${stripped} AS complemento,
       coalesce(parent.loc_no, l.loc_no) AS municipio,
       coalesce(parent.mun_nu, l.mun_nu) AS municipio_cod_ibge,
       b.ufe_sg AS uf, b.cpc_no AS nome
FROM log_cpc b
JOIN log_localidade l ON l.loc_nu = b.loc_nu
LEFT JOIN log_localidade parent ON parent.loc_nu = l.loc_nu_sub
