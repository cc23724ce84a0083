SELECT *, bronze_rows - silver_rows AS dropped_rows
FROM (
    SELECT 'estabelecimentos' AS dataset, count(*) AS bronze_rows,
        (SELECT count(*) FROM ${valid_establishments}) AS silver_rows
    FROM estabelecimentos
    UNION ALL SELECT 'empresas', count(*), (SELECT count(*) FROM ${valid_companies}) FROM empresas
    UNION ALL SELECT 'cnaes', count(*), count(DISTINCT cod_cnaes) FROM cnaes
    UNION ALL SELECT 'motivos', count(*), count(DISTINCT cod_motivo) FROM motivos
    UNION ALL SELECT 'municipios', count(*), count(DISTINCT cod_municipio) FROM municipios
    UNION ALL SELECT 'paises', count(*), count(DISTINCT cod_pais) FROM paises
    UNION ALL SELECT 'qualificacoes', count(*), count(DISTINCT cod_qualificacoes) FROM qualificacoes
)
