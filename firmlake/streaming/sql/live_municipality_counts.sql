SELECT cod_municipio, count(DISTINCT (cnpj, cnpj_ordem)) AS active, count(update_id) AS from_updates
FROM ${merged_establishments}
WHERE st_cadastral = 2
GROUP BY ALL
