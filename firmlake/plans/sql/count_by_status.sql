SELECT st_cadastral, ${status_label} AS descricao_st_cadastral, cod_municipio, count(*) AS Total
FROM ${valid_establishments}
GROUP BY ALL
