SELECT * FROM (${export_directory_json}) WHERE cep = '00100010'
