WITH moves AS (FROM ${before_and_after} WHERE town_before <> town_after),
arrivals AS (SELECT town_after AS cod_municipio, count(*) AS n FROM moves GROUP BY ALL),
departures AS (SELECT town_before AS cod_municipio, count(*) AS n FROM moves GROUP BY ALL)
SELECT cod_municipio, coalesce(a.n, 0) AS moved_in, coalesce(d.n, 0) AS moved_out, moved_in - moved_out AS net_gain,
    descricao AS municipio
FROM arrivals a FULL JOIN departures d USING (cod_municipio)
LEFT JOIN ${municipality_names} USING (cod_municipio)
