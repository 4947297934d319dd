WITH placed AS (
    SELECT * FROM (
        SELECT 'log_bairro' AS table_name, bai_nu AS row_id, loc_nu, ufe_sg, NULL AS district
        FROM log_bairro
        UNION ALL SELECT 'log_logradouro', log_nu, loc_nu, ufe_sg, bai_nu_ini FROM log_logradouro
        UNION ALL SELECT 'log_cpc', cpc_nu, loc_nu, ufe_sg, NULL FROM log_cpc
        UNION ALL SELECT 'log_grande_usuario', gru_nu, loc_nu, ufe_sg, bai_nu
            FROM log_grande_usuario
        UNION ALL SELECT 'log_unid_oper', uop_nu, loc_nu, ufe_sg, bai_nu FROM log_unid_oper
    ) SEMI JOIN log_localidade USING (loc_nu)
)
SELECT table_name, row_id, loc_nu, 'state' AS problem
FROM placed ANTI JOIN log_localidade USING (loc_nu, ufe_sg)
WHERE ufe_sg IS NOT NULL
UNION
SELECT table_name, row_id, p.loc_nu, 'district'
FROM placed p
JOIN log_bairro d ON d.bai_nu = district
JOIN log_localidade l ON l.loc_nu = p.loc_nu
GROUP BY table_name, row_id, p.loc_nu, district
HAVING count(*) FILTER (d.loc_nu IN (l.loc_nu, l.loc_nu_sub)) = 0
