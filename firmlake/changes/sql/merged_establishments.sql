WITH winners AS (
    SELECT * FROM ${usable_updates}
    QUALIFY row_number() OVER (PARTITION BY cnpj, cnpj_ordem ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT cnpj, cnpj_ordem, nome, st_cadastral, dt_st_cadastral, cod_cnaes, uf, cod_municipio, email,
    NULL::BIGINT AS update_id
FROM ${valid_establishments} e ANTI JOIN winners USING (cnpj, cnpj_ordem)
UNION ALL
SELECT cnpj, cnpj_ordem, nome, st_cadastral::INTEGER, strptime(dt_st_cadastral, '%Y%m%d')::DATE, cod_cnaes, uf,
    cod_municipio, email, update_id
FROM winners
WHERE change_kind <> 'D'
