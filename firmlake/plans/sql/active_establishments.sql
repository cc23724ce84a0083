SELECT * REPLACE (upper(uf) AS uf) FROM ${valid_establishments} WHERE st_cadastral = 2
