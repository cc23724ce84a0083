SELECT cnpj, cnpj_ordem, dt_inicio, cod_cnaes, cod_municipio
FROM estabelecimentos
WHERE dt_inicio IS NOT NULL AND cod_cnaes IS NOT NULL AND cod_municipio IS NOT NULL
