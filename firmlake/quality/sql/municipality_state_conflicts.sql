WITH placed AS (SELECT cnpj, cnpj_ordem, cod_municipio, upper(uf) AS uf FROM ${valid_establishments}),
usual AS (
    SELECT cod_municipio, first(uf ORDER BY n DESC, uf) AS usual_uf, max(n) / sum(n) AS usual_share
    FROM (SELECT cod_municipio, uf, count(*) AS n FROM placed GROUP BY ALL)
    GROUP BY cod_municipio
)
SELECT * FROM placed JOIN usual USING (cod_municipio) WHERE uf <> usual_uf
