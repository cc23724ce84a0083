SELECT * REPLACE (
    try_cast(st_cadastral AS INTEGER) AS st_cadastral,
    try_strptime(dt_st_cadastral, '%Y%m%d')::DATE AS dt_st_cadastral,
    try_strptime(dt_inicio, '%Y%m%d')::DATE AS dt_inicio,
    CASE WHEN regexp_full_match(dt_st_especial, '[0-9]{8}') AND dt_st_especial >= '0001'
        THEN try_strptime(dt_st_especial, '%Y%m%d')::DATE END AS dt_st_especial)
FROM estabelecimentos
WHERE ${establishment_rule}
