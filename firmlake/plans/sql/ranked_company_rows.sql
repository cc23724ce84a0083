SELECT *,
    row_number() OVER (PARTITION BY cnpj ORDER BY
        razao_social NULLS FIRST, cod_natureza_juridica NULLS FIRST, cod_qualificacao NULLS FIRST,
        capital_social NULLS FIRST, porte_empresa NULLS FIRST, ente_federativo NULLS FIRST) AS place,
    count(*) OVER (PARTITION BY cnpj) AS source_rows
FROM empresas
