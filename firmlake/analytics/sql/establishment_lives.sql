SELECT * REPLACE (upper(uf) AS uf), CASE WHEN st_cadastral <> 2 THEN greatest(dt_st_cadastral, dt_inicio) END AS ended
FROM ${valid_establishments}
