SELECT cnpj, cnpj_ordem, delivered AS st_cadastral, status, label
FROM (
    SELECT *, ${status_label} AS label
    FROM (SELECT cnpj, cnpj_ordem, st_cadastral AS delivered, status, status AS st_cadastral FROM ${statuses_as_read})
)
