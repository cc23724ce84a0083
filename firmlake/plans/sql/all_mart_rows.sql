SELECT 'estabelecimentos_por_st_cadastral' AS mart, st_cadastral::VARCHAR AS code, cod_municipio,
    descricao_st_cadastral AS label, Total AS total
FROM ${count_by_status}
UNION ALL SELECT 'novos_estabelecimentos_por_periodo', * FROM ${count_by_opening_month}
UNION ALL SELECT 'principais_atividades_economicas', * FROM ${count_by_activity}
UNION ALL SELECT 'estabelecimentos_por_estado', uf, NULL, NULL, Total FROM ${count_by_state}
UNION ALL SELECT 'estabelecimentos_por_municipio', * FROM ${count_by_municipality}
