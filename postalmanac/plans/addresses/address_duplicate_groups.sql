WITH RECURSIVE entries AS (
    SELECT *, if(cep SIMILAR TO '[0-9]{8}', cep, NULL) AS code FROM (${folded_entries})
),
links AS (
    SELECT a.address_id AS here, b.address_id AS there
    FROM entries a JOIN entries b USING (number, uf, municipio, street)
    UNION SELECT a.address_id, b.address_id FROM entries a JOIN entries b
        USING (number, code, street)
    UNION SELECT a.address_id, b.address_id FROM entries a JOIN entries b
        USING (number, code, bairro)
),
connected AS (
    SELECT address_id, address_id AS member FROM entries
    UNION
    SELECT address_id, there FROM connected JOIN links ON here = member
)
SELECT address_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL
