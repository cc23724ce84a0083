SELECT st_cadastral, ${status_label} AS descricao_st_cadastral, cod_municipio, n AS Total,
    n - coalesce(landed.Total, 0) AS net_change
FROM (SELECT st_cadastral, cod_municipio, count(*) AS n FROM ${merged_establishments} GROUP BY ALL) merged
LEFT JOIN ${count_by_status} landed USING (st_cadastral, cod_municipio)
