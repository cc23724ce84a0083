WITH keyed AS (
    SELECT cnpj, cnpj_ordem, count(*) AS row_count, count(DISTINCT [COLUMNS(* EXCLUDE (cnpj, cnpj_ordem))])
    FROM estabelecimentos
    GROUP BY cnpj, cnpj_ordem
), layout AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE estabelecimentos)
)
SELECT cnpj, cnpj_ordem, row_count, string_agg(column_name, ',' ORDER BY place) AS differing_columns
FROM keyed UNPIVOT (versions FOR column_name IN (COLUMNS(* EXCLUDE (cnpj, cnpj_ordem, row_count))))
JOIN layout USING (column_name)
WHERE versions > 1
GROUP BY ALL
