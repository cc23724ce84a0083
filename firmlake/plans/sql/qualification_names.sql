SELECT cod_qualificacoes, first(descricao ORDER BY descricao NULLS FIRST) AS descricao
FROM qualificacoes
GROUP BY ALL
