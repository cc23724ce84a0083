WITH listed(dataset, code, name) AS (
    SELECT 'cnaes', * FROM cnaes
    UNION SELECT 'motivos', * FROM motivos
    UNION SELECT 'municipios', * FROM municipios
    UNION SELECT 'natureza_juridica', * FROM natureza_juridica
    UNION SELECT 'paises', * FROM paises
    UNION SELECT 'qualificacoes', * FROM qualificacoes
), used(dataset, code) AS (
    SELECT unnest(['cnaes', 'municipios', 'motivos', 'paises']),
        unnest([cod_cnaes, cod_municipio, cod_motivo, cod_pais])
    FROM estabelecimentos
    UNION ALL SELECT unnest(['natureza_juridica', 'qualificacoes']), unnest([cod_natureza_juridica, cod_qualificacao])
    FROM empresas
    UNION ALL SELECT unnest(['qualificacoes', 'paises']), unnest([cod_qualificacao, cod_pais]) FROM socios
)
SELECT dataset, code, count(*) AS names, first(name ORDER BY name NULLS FIRST) AS chosen_name,
    first(name ORDER BY length(name) DESC NULLS LAST, name DESC) AS longest_name,
    (SELECT count(*) FROM used u WHERE u.dataset = l.dataset AND u.code = l.code) AS used_by
FROM listed l
GROUP BY dataset, code
HAVING count(*) > 1
