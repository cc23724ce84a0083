SELECT *,
    (row_number() OVER largest_first)::INTEGER AS state_rank,
    (row_number() OVER (ORDER BY total DESC, uf, cod_municipio))::INTEGER AS national_rank,
    total / sum(total) OVER (PARTITION BY uf) AS state_share,
    sum(total) OVER largest_first / sum(total) OVER (PARTITION BY uf) AS running_share
FROM (SELECT uf, cod_municipio, count(*) AS total FROM ${active_establishments} GROUP BY ALL)
WINDOW largest_first AS (PARTITION BY uf ORDER BY total DESC, cod_municipio)
