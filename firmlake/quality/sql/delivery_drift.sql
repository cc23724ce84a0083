WITH traits AS (
    SELECT is_new, st_cadastral AS status, upper(uf) AS state, cod_cnaes[1:2] AS division,
        dt_inicio[1:3] AS opening_decade, identificador_mtz_fil AS head_office_or_branch,
        (nome IS NOT NULL)::VARCHAR AS has_trade_name, (NOT ${establishment_rule})::VARCHAR AS is_rejected
    FROM (
        SELECT *, false AS is_new FROM estabelecimentos
        UNION ALL BY NAME SELECT *, true AS is_new FROM ${delivered_establishments})
), counts AS (
    SELECT trait, count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later,
        (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY trait) AS p,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY trait) AS q
    FROM traits UNPIVOT INCLUDE NULLS (value FOR trait IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY trait, value
)
SELECT trait, sum(earlier)::BIGINT AS old_rows, sum(later)::BIGINT AS new_rows,
    count(*) FILTER (later = 0) AS vanished_values, count(*) FILTER (earlier = 0) AS new_values,
    sum((q - p) * ln(q / p)) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'shifted'
        ELSE 'different' END AS verdict
FROM counts
GROUP BY trait
