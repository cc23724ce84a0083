SELECT *,
    translate(original,
        'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
        'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN') AS folded
FROM (
    SELECT 'empresas' AS dataset, cnpj AS code, razao_social AS original FROM empresas
    UNION SELECT 'estabelecimentos', cnpj, nome FROM estabelecimentos
    UNION SELECT 'cnaes', cod_cnaes, descricao FROM cnaes
)
WHERE original IS NOT NULL
