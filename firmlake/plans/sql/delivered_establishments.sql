SELECT f[4] AS identificador_mtz_fil, f[5] AS nome, f[6] AS st_cadastral, f[7] AS dt_st_cadastral,
    f[11] AS dt_inicio, f[12] AS cod_cnaes, f[20] AS uf, f[21] AS cod_municipio, f[30] AS dt_st_especial
FROM ${delivered_fields}
WHERE dataset = 'estabelecimentos'
