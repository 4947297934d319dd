SELECT u.uop_nu AS src_id, u.cep,
       (regexp_extract(uop_endereco, '^[^,]*')) ${stripped} AS logradouro,
       (substr(uop_endereco, nullif(instr(uop_endereco, ','), 0) + 1)) ${stripped} AS complemento,
       d.bai_no AS bairro,
       coalesce(parent.loc_no, l.loc_no) AS municipio,
       coalesce(parent.mun_nu, l.mun_nu) AS municipio_cod_ibge,
       u.ufe_sg AS uf, u.uop_no AS nome
FROM log_unid_oper u
JOIN log_localidade l ON l.loc_nu = u.loc_nu
JOIN log_bairro d ON d.bai_nu = u.bai_nu
LEFT JOIN log_localidade parent ON parent.loc_nu = l.loc_nu_sub
WHERE municipio_cod_ibge IS NOT NULL
