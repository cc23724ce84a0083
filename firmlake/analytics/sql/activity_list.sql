-- The main and the secondary activities of an establishment row, each once.
list_distinct([cod_cnaes] || list_filter(
    list_transform(string_split(coalesce(cod_cnaes2, ''), ','), lambda piece: trim(piece, ' ')),
    lambda piece: piece <> ''))
