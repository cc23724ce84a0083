SELECT cod_municipio,
    (row_number() OVER (PARTITION BY cod_municipio ORDER BY total DESC, cod_cnaes))::INTEGER AS activity_rank,
    cod_cnaes, descricao, total, total / sum(total) OVER (PARTITION BY cod_municipio) AS share
FROM (SELECT cod_municipio, cod_cnaes, count(*) AS total FROM ${active_establishments} GROUP BY ALL) c
LEFT JOIN ${activity_names} a USING (cod_cnaes)
QUALIFY activity_rank <= 5
