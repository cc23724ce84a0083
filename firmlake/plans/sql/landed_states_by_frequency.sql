SELECT uf, count(*) AS total FROM estabelecimentos GROUP BY uf ORDER BY total DESC, uf NULLS FIRST
