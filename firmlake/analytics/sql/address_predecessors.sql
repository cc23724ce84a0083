WITH sites AS MATERIALIZED (SELECT *, row_number() OVER () AS site FROM ${establishments_at_addresses})
SELECT a.cnpj, a.cnpj_ordem, a.dt_inicio, b.cnpj AS previous_cnpj, b.cnpj_ordem AS previous_ordem,
    (a.dt_inicio - b.dt_st_cadastral)::INTEGER AS gap_days
FROM sites a JOIN sites b USING (cod_municipio, logradouro, numero)
WHERE a.st_cadastral = 2 AND b.st_cadastral NOT BETWEEN 1 AND 4 AND a.cnpj <> b.cnpj
    AND b.dt_st_cadastral <= a.dt_inicio
QUALIFY row_number() OVER (PARTITION BY a.site ORDER BY b.dt_st_cadastral DESC, b.cnpj, b.cnpj_ordem) = 1
