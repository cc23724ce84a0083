WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY owned) AS owners FROM ${ownership_links} WHERE owner <> owned
), nodes AS MATERIALIZED (
    SELECT cnpj, count(*) OVER () AS n, cnpj NOT IN (SELECT owned FROM links) AS ownerless
    FROM (SELECT owner AS cnpj FROM links UNION SELECT owned FROM links)
), scores(step, cnpj, n, ownerless, score) AS (
    SELECT 0, cnpj, n, ownerless, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, cnpj, n, ownerless,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(ownerless, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT owner, sum(score / owners) AS inflow FROM scores JOIN links ON owned = cnpj GROUP BY owner
    ) passed ON owner = cnpj
    WHERE step < 20
)
SELECT cnpj, score, (SELECT count(*) FROM links WHERE owner = cnpj) AS holdings FROM scores WHERE step = 20
