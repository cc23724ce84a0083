SELECT uf, cod_municipio, descricao AS municipio, count(*) AS Total_estabelecimentos
FROM ${valid_establishments} e JOIN ${municipality_names} m USING (cod_municipio)
GROUP BY ALL
