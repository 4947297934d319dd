SELECT cep, logradouro, complemento, bairro, municipio, municipio_cod_ibge, uf, nome
FROM (${release_directories})
JOIN (${release_rulings}) USING (released_on)
WHERE release_no = 1 AND has_sound_sources
