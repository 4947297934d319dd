WITH directories AS (${release_directories}),
steps AS (FROM (${complete_releases}) WHERE next_release IS NOT NULL),
earlier AS (
    SELECT next_release AS released_on, cep, address, src, src_id
    FROM directories JOIN steps USING (released_on)
),
later AS (FROM directories WHERE released_on IN (SELECT next_release FROM steps))
SELECT released_on, cep,
       CASE WHEN e.cep IS NULL THEN 'added' WHEN l.cep IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       if(change_kind = 'changed', array_to_string(list_filter(
           ['logradouro', 'complemento', 'bairro', 'municipio', 'municipio_cod_ibge', 'uf', 'nome'],
           lambda name, i: e.address[i] IS DISTINCT FROM l.address[i]), ','), NULL)
           AS changed_columns,
       (SELECT min(n.cep) FROM later n
        WHERE l.cep IS NULL AND n.released_on = e.released_on AND n.src = e.src
          AND n.src_id = e.src_id) AS moved_to
FROM earlier e
FULL JOIN later l USING (released_on, cep)
WHERE e.address IS DISTINCT FROM l.address
