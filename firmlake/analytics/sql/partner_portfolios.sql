SELECT nome_socio, cnpj_cpf_socio, count(DISTINCT p.cnpj) AS companies, count(DISTINCT e.cnpj) AS operating,
    count(DISTINCT (e.cnpj, e.cnpj_ordem)) FILTER (e.cnpj IS NOT NULL) AS establishments,
    count(DISTINCT e.uf) AS states, min(dt_entrada) AS first_entry
FROM ${typed_partners} p LEFT JOIN ${active_establishments} e ON p.cnpj = e.cnpj
WHERE identificador_socio = '2' AND nome_socio IS NOT NULL AND cnpj_cpf_socio IS NOT NULL
GROUP BY ALL
HAVING companies >= 2
