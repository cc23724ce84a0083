WITH stocks AS (
    SELECT uf, cod_cnaes[1:2] AS division,
        count(*) FILTER (dt_inicio <= DATE '2018-12-31' AND coalesce(ended > DATE '2018-12-31', true)) AS a,
        count(*) FILTER (dt_inicio <= DATE '2023-12-31' AND coalesce(ended > DATE '2023-12-31', true)) AS b
    FROM ${establishment_lives}
    GROUP BY ALL
), paces AS (
    SELECT *, coalesce(sum(b - a) OVER () / nullif(sum(a) OVER (), 0), 0) AS country,
        coalesce(sum(b - a) OVER peers / nullif(sum(a) OVER peers, 0), 0) AS sector
    FROM stocks
    WINDOW peers AS (PARTITION BY division)
)
SELECT uf, sum(a)::BIGINT AS stock_before, sum(b)::BIGINT AS stock_after, sum(a * country) AS national_effect,
    sum(a * (sector - country)) AS mix_effect, sum(b - a - a * sector) AS local_effect
FROM paces
GROUP BY uf
