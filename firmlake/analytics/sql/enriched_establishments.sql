SELECT cnpj, cnpj_ordem, upper(uf) AS uf, st_cadastral, razao_social, porte_empresa, n.descricao AS natureza,
    m.descricao AS municipio, a.descricao AS atividade, r.descricao AS motivo, p.descricao AS pais
FROM ${valid_establishments} e
LEFT JOIN ${valid_companies} c USING (cnpj)
LEFT JOIN ${legal_nature_names} n USING (cod_natureza_juridica)
LEFT JOIN ${municipality_names} m USING (cod_municipio)
LEFT JOIN ${activity_names} a USING (cod_cnaes)
LEFT JOIN ${reason_names} r USING (cod_motivo)
LEFT JOIN ${country_names} p USING (cod_pais)
