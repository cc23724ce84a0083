SELECT cnpj, cnpj_ordem, st_cadastral, cod_cnaes, cod_municipio, uf, dt_inicio, dt_st_cadastral,
    ${broken_rules} AS reasons
FROM estabelecimentos
WHERE NOT ${establishment_rule}
