WITH ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY cnpj, cnpj_ordem) AS source_rows,
        row_number() OVER (PARTITION BY cnpj, cnpj_ordem ORDER BY dt_st_cadastral DESC, nulls_first) AS place
    FROM (
        SELECT *, list_transform([*COLUMNS(*)], lambda v: coalesce('.' || v, '')) AS nulls_first
        FROM estabelecimentos
        WHERE ${establishment_rule}
    )
)
SELECT cnpj, cnpj_ordem, nome, st_cadastral::INTEGER AS st_cadastral,
    strptime(dt_st_cadastral, '%Y%m%d')::DATE AS dt_st_cadastral, strptime(dt_inicio, '%Y%m%d')::DATE AS dt_inicio,
    cod_cnaes, uf, cod_municipio, email, source_rows
FROM ranked
WHERE place = 1
