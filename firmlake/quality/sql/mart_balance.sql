WITH figures AS (
    SELECT count(*) AS bronze_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows,
        count(*) FILTER (is_valid AND cod_municipio NOT IN (SELECT cod_municipio FROM municipios)) AS no_place,
        count(*) FILTER (is_valid AND cod_cnaes NOT IN (SELECT cod_cnaes FROM cnaes)) AS no_activity
    FROM (SELECT *, ${establishment_rule} AS is_valid FROM estabelecimentos)
)
SELECT *, bronze_rows - rejected_rows - unmatched_rows AS mart_total
FROM (
    SELECT unnest(['estabelecimentos_por_st_cadastral', 'novos_estabelecimentos_por_periodo',
            'principais_atividades_economicas', 'estabelecimentos_por_estado',
            'estabelecimentos_por_municipio']) AS mart,
        bronze_rows, rejected_rows, unnest([0, no_place, no_activity, 0, no_place]) AS unmatched_rows
    FROM figures
)
