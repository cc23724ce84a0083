SELECT cod_cnaes, first(descricao ORDER BY descricao NULLS FIRST) AS descricao FROM cnaes GROUP BY ALL
