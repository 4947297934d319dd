-- Every candidate with the reason why it is rejected; null for those in the directory.
WITH checked AS (
    SELECT *,
           CASE WHEN cep IS NULL OR municipio IS NULL OR municipio_cod_ibge IS NULL OR uf IS NULL
                    THEN 'required'
                WHEN length(cep) > 8 OR length(uf) > 2 OR length(bairro) > 72
                  OR length(municipio) > 72 OR length(logradouro) > 100
                  OR length(complemento) > 100 OR length(nome) > 100
                    THEN 'length'
           END AS fault
    FROM (${unified_candidates})
)
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY cep, fault) > count(*) OVER equals THEN 'collision'
            WHEN row_number() OVER equals > 1 THEN 'repeat'
       END AS reason
FROM checked
WINDOW equals AS (PARTITION BY cep, logradouro, complemento, bairro, municipio, municipio_cod_ibge,
                               uf, nome, src, src_id)
