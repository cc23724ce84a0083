WITH cutoffs AS (
    SELECT month, month + INTERVAL 1 MONTH AS cutoff, unnest([false, true]) AS as_known
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) calendar(month)
), winners AS (
    SELECT month, as_known, u.*
    FROM ${usable_updates} u JOIN cutoffs ON changed_at < cutoff AND (received_at < cutoff OR NOT as_known)
    QUALIFY row_number() OVER (
        PARTITION BY month, as_known, cnpj, cnpj_ordem ORDER BY changed_at DESC, update_id DESC) = 1
), landed AS (
    SELECT cnpj, cnpj_ordem, uf, unnest((SELECT list(cutoffs) FROM cutoffs), recursive := true)
    FROM ${active_establishments}
), counted AS (
    SELECT uf, month, as_known FROM landed ANTI JOIN winners USING (month, as_known, cnpj, cnpj_ordem)
    UNION ALL SELECT upper(uf), month, as_known FROM winners WHERE change_kind <> 'D' AND st_cadastral = '02'
    UNION ALL SELECT state, unnest((SELECT list(month) FROM cutoffs)), NULL FROM ${state_codes}
)
SELECT uf, strftime(month, '%Y-%m') AS ano_mes, count(*) FILTER (NOT as_known) AS active_actual,
    count(*) FILTER (as_known) AS active_known
FROM counted
GROUP BY ALL
