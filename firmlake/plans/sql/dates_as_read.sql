SELECT cnpj, cnpj_ordem,
    CASE WHEN regexp_full_match(COLUMNS('^dt_'), '[0-9]{8}') AND COLUMNS('^dt_') >= '0001'
        THEN try_strptime(COLUMNS('^dt_'), '%Y%m%d')::DATE END
FROM estabelecimentos
