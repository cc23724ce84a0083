WITH mix AS (
    SELECT *, sum(n * n) OVER (PARTITION BY cod_municipio)::DOUBLE AS square
    FROM (SELECT cod_municipio, cod_cnaes, count(*) AS n FROM ${active_establishments} GROUP BY ALL)
), pairs AS (
    SELECT a.cod_municipio, b.cod_municipio AS neighbour, sum(a.n * b.n) / sqrt(max(a.square * b.square)) AS similarity
    FROM mix a JOIN mix b ON a.cod_cnaes = b.cod_cnaes AND a.cod_municipio <> b.cod_municipio
    GROUP BY ALL
)
SELECT cod_municipio,
    (row_number() OVER (PARTITION BY cod_municipio ORDER BY round(similarity, 9) DESC, neighbour))::INTEGER
        AS neighbour_rank,
    neighbour, similarity
FROM pairs
QUALIFY neighbour_rank <= 5
