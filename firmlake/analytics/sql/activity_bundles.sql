WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, count(*) OVER () AS n, ${activity_list} AS codes
    FROM ${valid_establishments}
), ones AS (
    SELECT basket, n, greatest(5, n / 500) AS enough, unnest(codes) AS code FROM numbered
), twos AS (
    SELECT s.basket, s.n, s.enough, o.code, s.code || ',' || o.code AS pair
    FROM ones s JOIN ones o ON s.basket = o.basket AND s.code < o.code
    QUALIFY count(*) OVER (PARTITION BY s.code, o.code) >= s.enough
), threes AS (
    SELECT s.basket, s.n, s.enough, o.code, s.pair || ',' || o.code AS triple
    FROM twos s JOIN ones o ON s.basket = o.basket AND s.code < o.code
    QUALIFY count(*) OVER (PARTITION BY s.pair, o.code) >= s.enough
), fours AS (
    SELECT s.n, s.triple || ',' || o.code AS quadruple
    FROM threes s JOIN ones o ON s.basket = o.basket AND s.code < o.code
    QUALIFY count(*) OVER (PARTITION BY s.triple, o.code) >= s.enough
)
SELECT triple AS activities, 3 AS set_size, count(*) AS baskets, count(*) / max(n) AS support FROM threes GROUP BY 1
UNION ALL
SELECT quadruple, 4, count(*), count(*) / max(n) FROM fours GROUP BY 1
