WITH sites AS ${valid_establishments},
reach AS (
    SELECT cnpj, count(DISTINCT cnpj_ordem) AS establishments,
        count(DISTINCT cnpj_ordem) FILTER (st_cadastral = 2) AS active, count(DISTINCT upper(uf)) AS states,
        count(DISTINCT cod_municipio) AS municipalities, min(dt_inicio) AS first_opening
    FROM sites
    GROUP BY cnpj
), mains AS (
    SELECT cnpj, first(cod_cnaes ORDER BY n DESC, cod_cnaes) AS main_activity
    FROM (SELECT cnpj, cod_cnaes, count(DISTINCT cnpj_ordem) AS n FROM sites GROUP BY ALL)
    GROUP BY cnpj
), held AS (
    SELECT cnpj, count(*) AS partners FROM (SELECT DISTINCT cnpj, nome_socio, cnpj_cpf_socio FROM socios) GROUP BY cnpj
)
SELECT cnpj, razao_social, coalesce(establishments, 0) AS establishments, coalesce(active, 0) AS active,
    coalesce(states, 0) AS states, coalesce(municipalities, 0) AS municipalities, first_opening, main_activity,
    coalesce(partners, 0) AS partners
FROM ${valid_companies} c
LEFT JOIN reach USING (cnpj) LEFT JOIN mains USING (cnpj) LEFT JOIN held USING (cnpj)
