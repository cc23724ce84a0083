SELECT * EXCLUDE (source_rows) REPLACE (${capital_number} AS capital_social)
FROM ${chosen_company_rows}
WHERE razao_social IS NOT NULL AND regexp_full_match(cod_natureza_juridica, '[0-9]{4}')
