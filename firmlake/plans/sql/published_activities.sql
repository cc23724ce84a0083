-- The two strings are the letter replacements that published activity names carry.
SELECT cod_cnaes, translate(descricao, 'çãáéíóúâêîôû', 'caaeioeioou') AS descricao FROM ${activity_names}
