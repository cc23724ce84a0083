SELECT cnpj, cnpj_ordem, dt_inicio, strftime(dt_inicio, '%Y-%m') AS ano_mes FROM ${dates_as_read}
