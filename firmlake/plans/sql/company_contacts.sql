WITH active AS ${active_establishments}, phones AS (
    SELECT cnpj, cnpj_ordem, regexp_replace(unnest([ddd1, ddd2]), '[^0-9]', '', 'g') AS area,
        regexp_replace(unnest([telefone1, telefone2]), '[^0-9]', '', 'g') AS digits
    FROM active
), emails AS (
    SELECT cnpj, cnpj_ordem, string_split(address, '@') AS parts, address
    FROM (
        SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
        FROM active
    )
), given AS (
    SELECT cnpj, cnpj_ordem, 'phone' AS kind, area || digits AS contact
    FROM phones
    WHERE length(area) = 2 AND length(digits) IN (8, 9) AND replace(digits, digits[1], '') <> ''
    UNION ALL
    SELECT cnpj, cnpj_ordem, 'email', address
    FROM emails
    WHERE len(parts) = 2 AND parts[1] <> '' AND contains(parts[2], '.') AND NOT contains(address, ' ')
), counted AS (
    SELECT cnpj, kind, contact, count(DISTINCT cnpj_ordem) AS establishments,
        count(*) OVER (PARTITION BY kind, contact) AS shared_by
    FROM given
    GROUP BY cnpj, kind, contact
)
SELECT *, row_number() OVER (PARTITION BY cnpj, kind ORDER BY shared_by, establishments DESC, contact) = 1 AS preferred
FROM counted
