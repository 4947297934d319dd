SELECT released_on, file_name, v[1]::bigint AS log_nu, v[2] AS ufe_sg, v[3]::bigint AS loc_nu,
       v[4]::bigint AS bai_nu_ini, v[5]::bigint AS bai_nu_fim, v[6] AS log_no,
       v[7] AS log_complemento, v[8] AS cep, v[9] AS tlo_tx, v[10] AS log_sta_tlo,
       v[11] AS log_no_abrev
FROM (${release_rows})
WHERE table_name = 'log_logradouro'
