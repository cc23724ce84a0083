WITH places AS (
    SELECT cnpj,
        list(struct_pack(cnpj_ordem, nome, st_cadastral, dt_inicio, cod_cnaes, uf, cod_municipio) ORDER BY cnpj_ordem)
            AS establishments
    FROM ${latest_establishment_rows}
    GROUP BY cnpj
), holders AS (
    SELECT cnpj,
        list(
            struct_pack(identificador_socio, nome_socio, cnpj_cpf_socio, cod_qualificacao)
            ORDER BY identificador_socio NULLS FIRST, nome_socio NULLS FIRST, cnpj_cpf_socio NULLS FIRST,
                cod_qualificacao NULLS FIRST
        ) AS partners
    FROM (SELECT DISTINCT cnpj, identificador_socio, nome_socio, cnpj_cpf_socio, cod_qualificacao FROM socios)
    GROUP BY cnpj
)
SELECT cnpj, razao_social, cod_natureza_juridica, capital_social,
    coalesce(establishments, []) AS establishments, coalesce(partners, []) AS partners
FROM ${valid_companies}
LEFT JOIN places USING (cnpj)
LEFT JOIN holders USING (cnpj)
