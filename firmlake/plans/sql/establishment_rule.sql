-- The condition that a landed establishment record is valid.
coalesce(
    regexp_full_match(st_cadastral, '[0-9]{2}')
    AND cod_cnaes IS NOT NULL
    AND cod_municipio IS NOT NULL
    AND upper(uf) IN ${state_codes}
    AND regexp_full_match(dt_inicio, '[0-9]{8}')
    AND year(try_strptime(dt_inicio, '%Y%m%d')) >= 1900
    AND regexp_full_match(dt_st_cadastral, '[0-9]{8}')
    AND year(try_strptime(dt_st_cadastral, '%Y%m%d')) >= 1900,
    false)
