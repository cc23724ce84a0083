-- The two strings are the letter replacements that published activity names carry.
SELECT *, translate(descricao, 'çãáéíóúâêîôû', 'caaeioeioou') AS published,
    (SELECT count(*) FROM estabelecimentos e WHERE e.cod_cnaes = a.cod_cnaes) AS establishments
FROM cnaes a
