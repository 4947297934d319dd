-- Opens a query in which the six source tables are those of the release `edition` in `all_rows`.
WITH own AS (SELECT * FROM all_rows WHERE released_on = edition.released_on),
log_localidade AS (
    SELECT v[1]::bigint AS loc_nu, v[2] AS ufe_sg, v[3] AS loc_no, v[4] AS cep,
           v[7]::bigint AS loc_nu_sub, v[9]::bigint AS mun_nu
    FROM own WHERE table_name = 'log_localidade'),
log_bairro AS (SELECT v[1]::bigint AS bai_nu, v[4] AS bai_no FROM own
    WHERE table_name = 'log_bairro'),
log_logradouro AS (
    SELECT v[1]::bigint AS log_nu, v[2] AS ufe_sg, v[3]::bigint AS loc_nu,
        v[4]::bigint AS bai_nu_ini,
           v[6] AS log_no, v[8] AS cep, v[9] AS tlo_tx, v[10] AS log_sta_tlo
    FROM own WHERE table_name = 'log_logradouro'),
log_cpc AS (
    SELECT v[1]::bigint AS cpc_nu, v[2] AS ufe_sg, v[3]::bigint AS loc_nu, v[4] AS cpc_no,
           v[5] AS cpc_endereco, v[6] AS cep
    FROM own WHERE table_name = 'log_cpc'),
log_grande_usuario AS (
    SELECT v[1]::bigint AS gru_nu, v[2] AS ufe_sg, v[3]::bigint AS loc_nu, v[4]::bigint AS bai_nu,
           v[6] AS gru_no, v[7] AS gru_endereco, v[8] AS cep
    FROM own WHERE table_name = 'log_grande_usuario'),
log_unid_oper AS (
    SELECT v[1]::bigint AS uop_nu, v[2] AS ufe_sg, v[3]::bigint AS loc_nu, v[4]::bigint AS bai_nu,
           v[6] AS uop_no, v[7] AS uop_endereco, v[8] AS cep
    FROM own WHERE table_name = 'log_unid_oper')
