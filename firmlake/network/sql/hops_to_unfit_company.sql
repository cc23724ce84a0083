WITH RECURSIVE links AS MATERIALIZED ${neighbouring_companies},
reached(cnpj, hops, nearest_unfit) USING KEY (cnpj) AS (
    SELECT DISTINCT cnpj, 0, cnpj FROM estabelecimentos WHERE st_cadastral = '04'
    UNION ALL
    SELECT links.b, min(frontier.hops) + 1, min(frontier.nearest_unfit)
    FROM reached frontier
    JOIN links ON links.a = frontier.cnpj
    ANTI JOIN recurring.reached known ON known.cnpj = links.b
    GROUP BY links.b
)
SELECT * FROM reached
