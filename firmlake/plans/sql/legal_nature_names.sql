SELECT cod_natureza_juridica, first(descricao ORDER BY descricao NULLS FIRST) AS descricao
FROM natureza_juridica
GROUP BY ALL
