SELECT s.log_nu AS src_id, s.cep, ${street_name} AS logradouro, d.bai_no AS bairro,
       l.loc_no AS municipio, l.mun_nu AS municipio_cod_ibge, s.ufe_sg AS uf
FROM log_logradouro s
JOIN log_localidade l ON l.loc_nu = s.loc_nu
JOIN log_bairro d ON d.bai_nu = s.bai_nu_ini
