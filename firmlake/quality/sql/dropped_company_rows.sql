WITH judged AS (
    SELECT *,
        coalesce(razao_social IS NOT NULL AND regexp_full_match(cod_natureza_juridica, '[0-9]{4}'), false) AS usable
    FROM ${ranked_company_rows}
), with_outcome AS (
    SELECT *, NOT bool_or(usable AND place = 1) OVER (PARTITION BY cnpj) AS company_lost FROM judged
)
SELECT cnpj, razao_social, cod_natureza_juridica,
    CASE WHEN place > 1 THEN 'repeat' WHEN razao_social IS NULL THEN 'no_name' ELSE 'bad_nature' END AS reason,
    company_lost, company_lost AND usable AS recoverable
FROM with_outcome
WHERE place > 1 OR NOT usable
