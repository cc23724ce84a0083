SELECT cod_cnaes,
    translate(descricao,
        'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
        'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN') AS descricao,
    (SELECT count(*) FROM estabelecimentos e WHERE e.cod_cnaes = a.cod_cnaes) AS establishments
FROM ${activity_names} a
