WITH RECURSIVE last_moves AS (
    SELECT DISTINCT ON (named) named, cep_ant, cep, changed_at
    FROM delta_logradouro, unnest([cep_ant, cep]) AS codes(named)
    WHERE operacao = 'UPD' AND changed_at IS NOT NULL AND cep_ant != cep
    ORDER BY named, changed_at DESC, change_id DESC
),
retired AS (FROM last_moves WHERE named = cep_ant),
walks AS (
    SELECT cep_ant AS old_cep, cep AS next_cep, changed_at AS retired_at, cep AS current_cep,
        1 AS hops
    FROM retired
    UNION ALL
    SELECT old_cep, next_cep, retired_at, cep, hops + 1
        FROM walks JOIN retired ON cep_ant = current_cep
)
SELECT * FROM walks WHERE current_cep NOT IN (SELECT cep_ant FROM retired)
