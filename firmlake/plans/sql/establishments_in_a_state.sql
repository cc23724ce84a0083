SELECT cnpj, cnpj_ordem, uf FROM estabelecimentos WHERE upper(uf) IN ${state_codes}
