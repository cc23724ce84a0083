SELECT dataset, column_name, code, count(*) AS row_count
FROM (
    SELECT 'estabelecimentos' AS dataset, 'cnpj' AS column_name, cnpj AS code
        FROM estabelecimentos ANTI JOIN empresas USING (cnpj)
    UNION ALL SELECT 'estabelecimentos', 'cod_cnaes', cod_cnaes
        FROM estabelecimentos ANTI JOIN cnaes USING (cod_cnaes)
    UNION ALL SELECT 'estabelecimentos', 'cod_municipio', cod_municipio
        FROM estabelecimentos ANTI JOIN municipios USING (cod_municipio)
    UNION ALL SELECT 'estabelecimentos', 'cod_motivo', cod_motivo
        FROM estabelecimentos ANTI JOIN motivos USING (cod_motivo)
    UNION ALL SELECT 'estabelecimentos', 'cod_pais', cod_pais
        FROM estabelecimentos ANTI JOIN paises USING (cod_pais)
    UNION ALL SELECT 'empresas', 'cod_natureza_juridica', cod_natureza_juridica
        FROM empresas ANTI JOIN natureza_juridica USING (cod_natureza_juridica)
    UNION ALL SELECT 'empresas', 'cod_qualificacao', cod_qualificacao
        FROM empresas ANTI JOIN qualificacoes ON cod_qualificacao = cod_qualificacoes
    UNION ALL SELECT 'socios', 'cnpj', cnpj
        FROM socios ANTI JOIN empresas USING (cnpj)
    UNION ALL SELECT 'socios', 'cod_qualificacao', cod_qualificacao
        FROM socios ANTI JOIN qualificacoes ON cod_qualificacao = cod_qualificacoes
    UNION ALL SELECT 'socios', 'cod_pais', cod_pais
        FROM socios ANTI JOIN paises USING (cod_pais)
)
WHERE code IS NOT NULL
GROUP BY ALL
