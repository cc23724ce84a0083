SELECT cnpj, cnpj_ordem, st_cadastral FROM estabelecimentos WHERE regexp_full_match(st_cadastral, '[0-9]{2}')
