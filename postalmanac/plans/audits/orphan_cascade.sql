WITH RECURSIVE localities AS (
    SELECT loc_nu FROM log_localidade WHERE loc_nu_sub IS NULL
    UNION
    SELECT child.loc_nu FROM log_localidade child JOIN localities l ON l.loc_nu = child.loc_nu_sub
),
districts AS (SELECT bai_nu FROM log_bairro WHERE loc_nu IS NULL OR loc_nu IN (FROM localities)),
streets AS (
    SELECT log_nu FROM log_logradouro
    WHERE (loc_nu IS NULL OR loc_nu IN (FROM localities))
      AND (bai_nu_ini IS NULL OR bai_nu_ini IN (FROM districts))
      AND (bai_nu_fim IS NULL OR bai_nu_fim IN (FROM districts))
),
addressees AS (
    SELECT 'log_cpc' AS table_name, cpc_nu AS row_id, loc_nu, NULL AS bai_nu, NULL AS log_nu
    FROM log_cpc
    UNION ALL SELECT 'log_grande_usuario', gru_nu, loc_nu, bai_nu, log_nu FROM log_grande_usuario
    UNION ALL SELECT 'log_unid_oper', uop_nu, loc_nu, bai_nu, log_nu FROM log_unid_oper
),
accepted AS (
    SELECT 'log_localidade' AS table_name, loc_nu AS row_id FROM localities
    UNION ALL SELECT 'log_bairro', bai_nu FROM districts
    UNION ALL SELECT 'log_logradouro', log_nu FROM streets
    UNION ALL
    SELECT table_name, row_id FROM addressees
    WHERE (loc_nu IS NULL OR loc_nu IN (FROM localities))
      AND (bai_nu IS NULL OR bai_nu IN (FROM districts))
      AND (log_nu IS NULL OR log_nu IN (FROM streets))
),
cells AS (FROM (${staged_cells}) WHERE is_source)
SELECT c.table_name, c.row_id, if(count(missing_id) > 0, 'direct', 'inherited') AS cause,
       count(DISTINCT row_no) AS n_rows
FROM cells c
ANTI JOIN accepted USING (table_name, row_id)
LEFT JOIN (${audit_orphans}) o
    ON o.table_name = c.table_name AND o.column_name = c.column_name AND missing_id::varchar = value
GROUP BY ALL
