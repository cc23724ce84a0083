WITH events AS (
    SELECT uf, date_trunc('month', dt_inicio) AS month, 1 AS opens, 0 AS ends FROM ${establishment_lives}
    UNION ALL
    SELECT uf, date_trunc('month', ended), 0, 1 FROM ${establishment_lives} WHERE ended IS NOT NULL
), calendar AS (
    SELECT uf, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM events GROUP BY uf
), counts AS (
    SELECT uf, strftime(month, '%Y-%m') AS ano_mes, coalesce(sum(opens), 0)::BIGINT AS openings,
        coalesce(sum(ends), 0)::BIGINT AS endings
    FROM calendar LEFT JOIN events USING (uf, month)
    GROUP BY ALL
)
SELECT *, (sum(openings - endings) OVER timeline)::BIGINT AS stock,
    openings / nullif(lag(openings, 12) OVER timeline, 0) - 1 AS openings_change
FROM counts
WINDOW timeline AS (PARTITION BY uf ORDER BY ano_mes)
