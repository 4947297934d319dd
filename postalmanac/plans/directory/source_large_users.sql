SELECT u.gru_nu AS src_id, u.cep,
       (regexp_extract(gru_endereco, '^[^,]*')) ${stripped} AS logradouro,
       (substr(gru_endereco, nullif(instr(gru_endereco, ','), 0) + 1)) ${stripped} AS complemento,
       d.bai_no AS bairro,
       coalesce(parent.loc_no, l.loc_no) AS municipio,
       coalesce(parent.mun_nu, l.mun_nu) AS municipio_cod_ibge,
       u.ufe_sg AS uf, u.gru_no AS nome
FROM log_grande_usuario u
JOIN log_localidade l ON l.loc_nu = u.loc_nu
JOIN log_bairro d ON d.bai_nu = u.bai_nu
LEFT JOIN log_localidade parent ON parent.loc_nu = l.loc_nu_sub
