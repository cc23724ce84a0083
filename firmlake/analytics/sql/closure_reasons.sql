WITH summary AS (
    SELECT year(dt_st_cadastral)::INTEGER AS closure_year, cod_motivo, count(*) AS closures,
        median(greatest(dt_st_cadastral - dt_inicio, 0))::DOUBLE AS median_age_days
    FROM ${valid_establishments}
    WHERE st_cadastral NOT BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT closure_year, cod_motivo, descricao AS motivo, closures,
    closures / sum(closures) OVER (PARTITION BY closure_year) AS year_share, median_age_days
FROM summary LEFT JOIN ${reason_names} r USING (cod_motivo)
