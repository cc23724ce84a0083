-- The names of the rules that a landed establishment record breaks.
concat_ws(',',
    if(regexp_full_match(st_cadastral, '[0-9]{2}'), NULL, 'bad_status'),
    if(cod_cnaes IS NOT NULL, NULL, 'no_activity'),
    if(cod_municipio IS NOT NULL, NULL, 'no_municipality'),
    if(upper(uf) IN ${state_codes}, NULL, 'bad_state'),
    if(regexp_full_match(dt_inicio, '[0-9]{8}') AND year(try_strptime(dt_inicio, '%Y%m%d')) >= 1900,
        NULL, 'bad_start_date'),
    if(regexp_full_match(dt_st_cadastral, '[0-9]{8}') AND year(try_strptime(dt_st_cadastral, '%Y%m%d')) >= 1900,
        NULL, 'bad_status_date'))
