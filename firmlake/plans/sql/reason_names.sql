SELECT cod_motivo, first(descricao ORDER BY descricao NULLS FIRST) AS descricao FROM motivos GROUP BY ALL
