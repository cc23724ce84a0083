WITH moments AS (
    SELECT *, CASE WHEN change_kind <> 'D' THEN [st_cadastral, cod_cnaes, cod_municipio] END AS state
    FROM establishment_updates
    QUALIFY row_number() OVER (PARTITION BY cnpj, cnpj_ordem, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cnpj, cnpj_ordem ORDER BY changed_at)
)
SELECT cnpj, cnpj_ordem, (count(state) OVER timeline)::INTEGER AS version_no, st_cadastral, cod_cnaes, cod_municipio,
    changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW timeline AS (PARTITION BY cnpj, cnpj_ordem ORDER BY changed_at)
QUALIFY state IS NOT NULL
