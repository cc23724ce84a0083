WITH counts AS (
    SELECT upper(uf) AS uf, cod_municipio, cod_cnaes, ${status_label} AS status,
        year(dt_inicio)::INTEGER AS opening_year, count(*) AS establishments
    FROM ${valid_establishments}
    GROUP BY ALL
)
SELECT c.*, dense_rank() OVER (ORDER BY uf, cod_municipio) AS place_key, m.descricao AS municipio,
    ${region_of_state} AS region, dense_rank() OVER (ORDER BY cod_cnaes) AS activity_key,
    a.descricao AS atividade, cod_cnaes[1:2] AS division
FROM counts c
LEFT JOIN ${municipality_names} m USING (cod_municipio)
LEFT JOIN ${activity_names} a USING (cod_cnaes)
