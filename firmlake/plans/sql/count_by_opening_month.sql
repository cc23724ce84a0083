SELECT strftime(dt_inicio, '%Y-%m') AS ano_mes, cod_municipio, descricao AS municipio, count(*) AS Total
FROM ${valid_establishments} e JOIN ${municipality_names} m USING (cod_municipio)
GROUP BY ALL
