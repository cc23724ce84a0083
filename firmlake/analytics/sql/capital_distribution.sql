WITH funded AS (
    SELECT cod_natureza_juridica, porte_empresa, CASE WHEN capital_social > 0 THEN capital_social END AS capital
    FROM ${valid_companies}
), ranked AS (
    SELECT *,
        row_number() OVER (peers ORDER BY capital DESC NULLS LAST) <= ceil(count(capital) OVER peers / 10) AS is_top
    FROM funded
    WINDOW peers AS (PARTITION BY cod_natureza_juridica, porte_empresa)
)
SELECT cod_natureza_juridica, porte_empresa, descricao AS natureza, count(*) AS companies,
    count(capital) AS with_capital, sum(capital) AS total_capital, median(capital) AS median_capital,
    sum(capital) FILTER (is_top) / sum(capital) AS top_tenth_share
FROM ranked LEFT JOIN ${legal_nature_names} n USING (cod_natureza_juridica)
GROUP BY ALL
