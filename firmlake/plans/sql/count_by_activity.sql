SELECT cod_cnaes, cod_municipio, descricao, count(*) AS Total
FROM ${valid_establishments} e JOIN ${published_activities} a USING (cod_cnaes)
GROUP BY ALL
