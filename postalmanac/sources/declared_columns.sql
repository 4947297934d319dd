-- One row per declared column. Each is written as its name, its type (i integer, sN text of at
-- most N characters, or a list of values), * for a key or ! for a required column, and >table for
-- a reference.
WITH layouts(table_name, declarations) AS (VALUES
    ('log_localidade', ['loc_nu i*', 'ufe_sg s2!', 'loc_no s72!', 'cep s8', 'loc_in_sit {0,1,2,3}!',
        'loc_in_tipo_loc {D,M,P}!', 'loc_nu_sub i >log_localidade', 'loc_no_abrev s36',
        'mun_nu i']),
    ('log_bairro', ['bai_nu i*', 'ufe_sg s2!', 'loc_nu i! >log_localidade', 'bai_no s72!',
        'bai_no_abrev s36']),
    ('log_logradouro', ['log_nu i*', 'ufe_sg s2!', 'loc_nu i! >log_localidade',
        'bai_nu_ini i! >log_bairro', 'bai_nu_fim i >log_bairro', 'log_no s100!',
        'log_complemento s100', 'cep s8!', 'tlo_tx s36!', 'log_sta_tlo s1', 'log_no_abrev s36']),
    ('log_cpc', ['cpc_nu i*', 'ufe_sg s2!', 'loc_nu i! >log_localidade', 'cpc_no s72!',
        'cpc_endereco s100!', 'cep s8!']),
    ('log_grande_usuario', ['gru_nu i*', 'ufe_sg s2!', 'loc_nu i! >log_localidade',
        'bai_nu i! >log_bairro', 'log_nu i >log_logradouro', 'gru_no s72!', 'gru_endereco s100!',
        'cep s8!', 'gru_no_abrev s36']),
    ('log_unid_oper', ['uop_nu i*', 'ufe_sg s2!', 'loc_nu i! >log_localidade',
        'bai_nu i! >log_bairro', 'log_nu i >log_logradouro', 'uop_no s100!', 'uop_endereco s100!',
        'cep s8!', 'uop_in_cp s1', 'uop_no_abrev s36']),
    ('log_faixa_uf', ['ufe_sg s2*', 'ufe_cep_ini s8*', 'ufe_cep_fim s8!']),
    ('log_faixa_localidade', ['loc_nu i* >log_localidade', 'loc_cep_ini s8*', 'loc_cep_fim s8',
        'loc_tipo_faixa {T,C}*']),
    ('log_faixa_bairro', ['bai_nu i* >log_bairro', 'fcb_cep_ini s8*', 'fcb_cep_fim s8!']),
    ('log_faixa_cpc', ['cpc_nu i* >log_cpc', 'cpc_inicial s6*', 'cpc_final s6*']),
    ('log_faixa_uop', ['upo_nu i* >log_unid_oper', 'fnc_inicial i*', 'fnc_final i!']),
    ('log_num_sec', ['log_nu i* >log_logradouro', 'sec_nu_ini s10', 'sec_nu_fim s10',
        'sec_in_lado {A,P,I,D,E}']),
    ('log_var_loc', ['loc_nu i* >log_localidade', 'val_nu i*', 'val_tx s72!']),
    ('log_var_bai', ['bai_nu i* >log_bairro', 'vdb_nu i*', 'vdb_tx s72!']),
    ('log_var_log', ['log_nu i* >log_logradouro', 'vlo_nu i*', 'tlo_tx s36', 'vlo_tx s150']),
    ('ect_pais', ['pai_sg s2*', 'pai_sg_alternativa s3', 'pai_no_portugues s72',
        'pai_no_ingles s72', 'pai_no_frances s72', 'pai_abreviatura s36'])
)
SELECT table_name,
       if(table_name = 'log_logradouro', 'LOG_LOGRADOURO_*.TXT', upper(table_name) || '.TXT')
           AS file_pattern,
       table_name IN ('log_localidade', 'log_bairro', 'log_logradouro', 'log_cpc',
                      'log_grande_usuario', 'log_unid_oper') AS is_source,
       list_position(declarations, declaration) AS ordinal,
       split_part(declaration, ' ', 1) AS column_name,
       declaration LIKE '% i%' AS is_integer,
       try_cast(regexp_extract(declaration, ' s([0-9]+)', 1) AS int) AS max_length,
       string_split(nullif(regexp_extract(declaration, '\{(.*)\}', 1), ''), ',') AS allowed,
       contains(declaration, '*') AS is_key,
       regexp_matches(declaration, '[*!]') AS is_required,
       nullif(split_part(declaration, '>', 2), '') AS target_table
FROM layouts, unnest(declarations) AS each(declaration)
