SELECT cod_cnaes, cod_municipio, Total AS total,
    row_number() OVER (ORDER BY Total DESC, cod_cnaes, cod_municipio) AS row_position
FROM ${count_by_activity}
