WITH changes AS (
    SELECT DISTINCT *,
           CASE WHEN coalesce(operacao, '') NOT IN ('INS', 'UPD', 'DEL') THEN 'bad_operation'
                WHEN changed_at IS NULL THEN 'no_time' END AS fault
    FROM delta_logradouro
),
-- `codes` is the state that a change meets: the street's codes, or null if it is absent.
replayed AS (
    SELECT *, lag(change_id) OVER in_order AS previous_change_id,
           lag(if(operacao = 'DEL', NULL, [cep]), 1, first_codes) OVER in_order AS codes
    FROM changes
    LEFT JOIN (SELECT log_nu, list(cep) AS first_codes FROM log_logradouro GROUP BY ALL)
        USING (log_nu)
    WHERE fault IS NULL
    WINDOW in_order AS (PARTITION BY log_nu ORDER BY changed_at, change_id)
)
SELECT change_id, log_nu,
       CASE WHEN operacao = 'INS' AND codes IS NOT NULL THEN 'insert_exists'
            WHEN operacao = 'UPD' AND codes IS NULL THEN 'update_absent'
            WHEN operacao = 'DEL' AND codes IS NULL THEN 'delete_absent'
            WHEN operacao = 'UPD' AND NOT list_contains(codes, cep_ant) THEN 'old_code_mismatch'
       END AS problem,
       previous_change_id
FROM replayed
WHERE problem IS NOT NULL
UNION ALL
SELECT change_id, log_nu, fault, NULL FROM changes WHERE fault IS NOT NULL
