SELECT f[1] AS cod_municipio, f[2] AS descricao FROM ${delivered_fields} WHERE dataset = 'municipios'
