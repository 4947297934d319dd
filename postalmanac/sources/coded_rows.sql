-- The rows of all tables that hand out postal codes.
SELECT 'log_localidade' AS table_name, loc_nu AS row_id, loc_nu, cep FROM log_localidade
UNION ALL SELECT 'log_logradouro', log_nu, loc_nu, cep FROM log_logradouro
UNION ALL SELECT 'log_cpc', cpc_nu, loc_nu, cep FROM log_cpc
UNION ALL SELECT 'log_grande_usuario', gru_nu, loc_nu, cep FROM log_grande_usuario
UNION ALL SELECT 'log_unid_oper', uop_nu, loc_nu, cep FROM log_unid_oper
