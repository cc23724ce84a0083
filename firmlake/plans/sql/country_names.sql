SELECT cod_pais, first(descricao ORDER BY descricao NULLS FIRST) AS descricao FROM paises GROUP BY ALL
