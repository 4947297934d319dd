-- One row per row and column of the eight staged tables, with the value as text.
WITH all_rows AS (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'log_localidade' AS table_name, [UNPACK(COLUMNS(*)::varchar)] AS v
            FROM log_localidade
        UNION ALL SELECT 'log_bairro', [UNPACK(COLUMNS(*)::varchar)] FROM log_bairro
        UNION ALL SELECT 'log_logradouro', [UNPACK(COLUMNS(*)::varchar)] FROM log_logradouro
        UNION ALL SELECT 'log_cpc', [UNPACK(COLUMNS(*)::varchar)] FROM log_cpc
        UNION ALL SELECT 'log_grande_usuario', [UNPACK(COLUMNS(*)::varchar)] FROM log_grande_usuario
        UNION ALL SELECT 'log_unid_oper', [UNPACK(COLUMNS(*)::varchar)] FROM log_unid_oper
        UNION ALL SELECT 'log_faixa_localidade', [UNPACK(COLUMNS(*)::varchar)]
                  FROM log_faixa_localidade
        UNION ALL SELECT 'log_num_sec', [UNPACK(COLUMNS(*)::varchar)] FROM log_num_sec
    )
)
SELECT row_no, v[1]::bigint AS row_id, v, declared.*, v[ordinal] AS value
FROM all_rows
JOIN (${declared_columns}) AS declared USING (table_name)
