SELECT grouping(uf, status, division, porte_empresa)::INTEGER AS rolled_up, uf, status, division, porte_empresa,
    count(*) AS establishments, count(DISTINCT cnpj) AS companies
FROM (
    SELECT cnpj, upper(uf) AS uf, ${status_label} AS status, left(cod_cnaes, 2) AS division, porte_empresa
    FROM ${valid_establishments} e LEFT JOIN ${valid_companies} c USING (cnpj)
)
GROUP BY CUBE (uf, status, division, porte_empresa)
HAVING count(*) > 0
