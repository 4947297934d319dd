WITH addresses AS (
    SELECT 'log_logradouro' AS table_name, log_nu AS row_id, cep, loc_nu, bai_nu_ini AS bai_nu
    FROM log_logradouro
    UNION ALL SELECT 'log_cpc', cpc_nu, cep, loc_nu, NULL FROM log_cpc
    UNION ALL SELECT 'log_grande_usuario', gru_nu, cep, loc_nu, bai_nu FROM log_grande_usuario
    UNION ALL SELECT 'log_unid_oper', uop_nu, cep, loc_nu, bai_nu FROM log_unid_oper
)
SELECT * FROM (
    SELECT table_name, row_id, cep,
           CASE WHEN NOT EXISTS (FROM log_localidade l WHERE l.loc_nu = a.loc_nu) THEN 'no_locality'
                WHEN table_name != 'log_cpc'
                 AND NOT EXISTS (FROM log_bairro d WHERE d.bai_nu = a.bai_nu) THEN 'no_district'
                WHEN table_name = 'log_unid_oper' AND NOT EXISTS (
                        FROM log_localidade l LEFT JOIN log_localidade p ON p.loc_nu = l.loc_nu_sub
                        WHERE l.loc_nu = a.loc_nu AND coalesce(p.mun_nu, l.mun_nu) IS NOT NULL)
                    THEN 'no_municipality_code'
           END AS reason
    FROM addresses a
    UNION ALL
    SELECT 'log_localidade', loc_nu, cep,
           CASE WHEN loc_nu_sub IS NULL THEN if(mun_nu IS NULL, 'no_municipality_code', NULL)
                WHEN NOT EXISTS (FROM log_localidade p WHERE p.loc_nu = l.loc_nu_sub)
                    THEN 'no_parent'
                WHEN NOT EXISTS (FROM log_localidade p
                                 WHERE p.loc_nu = l.loc_nu_sub AND p.mun_nu IS NOT NULL)
                    THEN 'no_municipality_code'
           END
    FROM log_localidade l
    WHERE cep IS NOT NULL
)
WHERE reason IS NOT NULL
