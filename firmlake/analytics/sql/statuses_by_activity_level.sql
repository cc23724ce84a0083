SELECT activity_level, code,
    count(*) FILTER (st_cadastral = 1) AS nula, count(*) FILTER (st_cadastral = 2) AS ativa,
    count(*) FILTER (st_cadastral = 3) AS suspensa, count(*) FILTER (st_cadastral = 4) AS inapta,
    count(*) FILTER (st_cadastral NOT BETWEEN 1 AND 4) AS baixada, count(*) AS total
FROM (
    SELECT st_cadastral, unnest(['division', 'group', 'class', 'subclass']) AS activity_level,
        unnest([cod_cnaes[:2], cod_cnaes[:3], cod_cnaes[:5], cod_cnaes]) AS code
    FROM ${valid_establishments}
    WHERE regexp_full_match(cod_cnaes, '[0-9]{7}')
)
GROUP BY ALL
