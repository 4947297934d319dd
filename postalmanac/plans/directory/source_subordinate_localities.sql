SELECT child.loc_nu AS src_id, child.cep, child.loc_no AS bairro, parent.loc_no AS municipio,
       parent.mun_nu AS municipio_cod_ibge, child.ufe_sg AS uf
FROM log_localidade child
JOIN log_localidade parent ON parent.loc_nu = child.loc_nu_sub
WHERE child.cep IS NOT NULL AND parent.mun_nu IS NOT NULL
