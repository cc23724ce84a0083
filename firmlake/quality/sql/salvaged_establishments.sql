WITH places AS (
    SELECT if(regexp_full_match(cep, '[0-9]{8}'), cep[1:5], NULL) AS area, cod_municipio AS town, upper(uf) AS state
    FROM ${valid_establishments}
), towns AS (
    SELECT area, town FROM places GROUP BY area, town QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY area) >= 0.9
), states AS (
    SELECT town, state FROM places GROUP BY town, state QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY town) >= 0.9
), rejected AS (
    SELECT *, ${broken_rules} AS reasons FROM estabelecimentos WHERE reasons <> ''
), repaired AS (
    SELECT cnpj, cnpj_ordem,
        if(regexp_full_match(st_cadastral, ' *0{0,7}[0-9]{1,2} *'), ('0' || trim(st_cadastral))[-2:], NULL)
            AS st_cadastral,
        cod_cnaes, coalesce(r.cod_municipio, t.town) AS cod_municipio,
        if(upper(trim(uf, ' ')) IN ${state_codes} OR upper(trim(uf, ' ')) = 'EX', trim(uf, ' '), s.state) AS uf,
        regexp_replace(trim(dt_inicio, ' '), '^(\d{4})-(\d{2})-(\d{2})$', '\1\2\3') AS dt_inicio,
        regexp_replace(trim(dt_st_cadastral, ' '), '^(\d{4})-(\d{2})-(\d{2})$', '\1\2\3') AS dt_st_cadastral,
        reasons
    FROM rejected r
    LEFT JOIN towns t ON t.area = if(regexp_full_match(cep, '[0-9]{8}'), cep[1:5], NULL)
    LEFT JOIN states s ON s.town = coalesce(r.cod_municipio, t.town)
)
FROM repaired WHERE ${establishment_rule}
