-- The directory in the same terms as the folded entries.
SELECT cep, src, src_id,
       (d.uf) ${folded} AS uf,
       (d.municipio) ${folded} AS municipio,
       (d.bairro) ${folded} AS bairro,
       (d.logradouro) ${folded} AS street
FROM (${unified_directory}) d
