WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, ${activity_list} AS codes FROM ${active_establishments}
), items AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS uses FROM (SELECT basket, unnest(codes) AS code FROM baskets)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.uses AS sets_a, b.uses AS sets_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.uses * b.uses) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.code < b.code
GROUP BY a.code, b.code, a.uses, b.uses
HAVING count(*) >= 3
