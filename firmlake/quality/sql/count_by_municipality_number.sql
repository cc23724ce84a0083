WITH names AS (
    SELECT try_cast(cod_municipio AS INTEGER) AS municipality_number,
        first(descricao ORDER BY descricao NULLS FIRST) AS municipio, list(cod_municipio) AS spellings
    FROM municipios
    WHERE regexp_full_match(cod_municipio, ' *[0-9]{1,9} *')
    GROUP BY ALL
)
SELECT upper(uf) AS uf, municipality_number, municipio, count(*) AS total,
    count(*) FILTER (NOT list_contains(spellings, cod_municipio)) AS recovered
FROM ${valid_establishments} e JOIN names ON try_cast(cod_municipio AS INTEGER) = municipality_number
WHERE regexp_full_match(cod_municipio, ' *[0-9]{1,9} *')
GROUP BY ALL
