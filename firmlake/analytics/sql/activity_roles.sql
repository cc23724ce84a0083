SELECT uf, code AS cod_cnaes, count(*) FILTER (code = main) AS as_main,
    count(*) FILTER (code <> main) AS as_secondary, count(DISTINCT cnpj) AS companies
FROM (SELECT uf, cnpj, cod_cnaes AS main, unnest(${activity_list}) AS code FROM ${active_establishments})
GROUP BY ALL
