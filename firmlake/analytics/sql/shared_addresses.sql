SELECT cod_municipio, logradouro, numero, count(DISTINCT cnpj) AS companies,
    count(DISTINCT (cnpj, cnpj_ordem)) AS establishments, count(DISTINCT cod_cnaes) AS activities,
    min(dt_inicio) AS first_opening, max(dt_inicio) AS last_opening
FROM ${establishments_at_addresses}
WHERE st_cadastral = 2
GROUP BY ALL
HAVING companies >= 3
