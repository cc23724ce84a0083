SELECT cnpj, cnpj_ordem, st_cadastral,
    CASE WHEN regexp_full_match(st_cadastral, ' *[0-9]{1,9} *') THEN try_cast(st_cadastral AS INTEGER) END AS status
FROM estabelecimentos
