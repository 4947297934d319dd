-- The street table after all valid changes, with a marker row for each deleted street.
WITH deciding AS (
    SELECT DISTINCT ON (log_nu) *
    FROM delta_logradouro
    WHERE operacao IN ('INS', 'UPD', 'DEL') AND changed_at IS NOT NULL
    ORDER BY log_nu, changed_at DESC, change_id DESC
)
SELECT *, NULL::bigint AS change_id, false AS is_deleted
FROM log_logradouro ANTI JOIN deciding USING (log_nu)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, operacao, cep_ant), false AS is_deleted
FROM deciding WHERE operacao != 'DEL'
UNION ALL BY NAME
SELECT log_nu, change_id, true AS is_deleted FROM deciding WHERE operacao = 'DEL'
