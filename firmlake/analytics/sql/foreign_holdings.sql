WITH held AS (
    SELECT cod_pais, nome_socio, cnpj, capital_social, row_number() OVER (PARTITION BY cod_pais, cnpj) AS place
    FROM socios JOIN ${valid_companies} c USING (cnpj)
    WHERE identificador_socio = '3'
)
SELECT cod_pais, descricao AS pais, count(DISTINCT nome_socio) AS partners, count(DISTINCT cnpj) AS companies,
    sum(capital_social) FILTER (place = 1) AS total_capital
FROM held LEFT JOIN ${country_names} n USING (cod_pais)
GROUP BY ALL
