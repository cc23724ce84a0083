SELECT cnpj, cnpj_ordem, cod_municipio, descricao AS municipio
FROM estabelecimentos JOIN ${municipality_names} m USING (cod_municipio)
