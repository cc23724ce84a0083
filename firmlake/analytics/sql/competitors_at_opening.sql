WITH sites AS MATERIALIZED (SELECT *, row_number() OVER () AS site FROM ${establishment_lives})
SELECT a.cnpj, a.cnpj_ordem, a.cod_municipio, a.cod_cnaes, a.dt_inicio,
    count(*) FILTER (b.dt_inicio <= a.dt_inicio AND (b.ended IS NULL OR b.ended > a.dt_inicio)) AS competitors,
    count(*) FILTER (b.dt_inicio - a.dt_inicio BETWEEN 1 AND 365) AS entrants_next_year
FROM sites a
LEFT JOIN sites b ON a.cod_municipio = b.cod_municipio AND a.cod_cnaes = b.cod_cnaes AND a.cnpj <> b.cnpj
GROUP BY a.site, a.cnpj, a.cnpj_ordem, a.cod_municipio, a.cod_cnaes, a.dt_inicio
