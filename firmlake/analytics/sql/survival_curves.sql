SELECT *, survivors / opened AS survival_rate
FROM (
    SELECT left(cod_cnaes, 2) AS division, year(dt_inicio)::INTEGER AS start_year, years_after, count(*) AS opened,
        count(*) FILTER (ended IS NULL OR ended > dt_inicio + to_years(years_after)) AS survivors
    FROM (SELECT *, unnest(range(1, 11))::INTEGER AS years_after FROM ${establishment_lives})
    WHERE year(dt_inicio) + years_after <= 2023
    GROUP BY ALL
)
