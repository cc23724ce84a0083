WITH landed AS (
    SELECT cnpj, cnpj_ordem, ${status_label} AS status_before, cod_municipio AS town_before
    FROM ${valid_establishments}
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, cnpj_ordem ORDER BY dt_st_cadastral DESC, status_before DESC, cod_municipio DESC) = 1
), newest AS (
    SELECT cnpj, cnpj_ordem, change_kind, try_cast(st_cadastral AS INTEGER) AS st_cadastral, cod_municipio
    FROM ${usable_updates}
    QUALIFY row_number() OVER (PARTITION BY cnpj, cnpj_ordem ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT status_before, town_before,
    CASE WHEN change_kind IS NULL THEN status_before WHEN change_kind <> 'D' THEN ${status_label} END AS status_after,
    CASE WHEN change_kind IS NULL THEN town_before WHEN change_kind <> 'D' THEN cod_municipio END AS town_after
FROM landed FULL JOIN newest USING (cnpj, cnpj_ordem)
