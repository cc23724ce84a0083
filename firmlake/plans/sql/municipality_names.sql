SELECT cod_municipio, first(descricao ORDER BY descricao NULLS FIRST) AS descricao FROM municipios GROUP BY ALL
