SELECT loc_nu AS src_id, cep, loc_no AS municipio, mun_nu AS municipio_cod_ibge, ufe_sg AS uf
FROM log_localidade
WHERE cep IS NOT NULL AND loc_nu_sub IS NULL AND mun_nu IS NOT NULL
