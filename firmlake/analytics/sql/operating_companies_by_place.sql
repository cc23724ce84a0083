SELECT CASE grouping(region, uf, cod_municipio)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country' END AS geo_level,
    region, uf, cod_municipio, count(*) AS establishments, count(DISTINCT cnpj) AS companies
FROM (SELECT *, ${region_of_state} AS region FROM ${active_establishments})
GROUP BY ROLLUP (region, uf, cod_municipio)
HAVING count(*) > 0
