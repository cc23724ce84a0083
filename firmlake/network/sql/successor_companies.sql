WITH lives AS (
    SELECT cnpj, min(dt_inicio) AS opened, if(bool_or(st_cadastral = 2), NULL, max(ended)) AS ended,
        first(cod_cnaes[1:2] ORDER BY dt_inicio, cod_cnaes[1:2], uf) AS division,
        first(uf ORDER BY dt_inicio, cod_cnaes[1:2], uf) AS uf
    FROM ${establishment_lives}
    GROUP BY cnpj
), ventures AS (
    SELECT DISTINCT nome_socio, cnpj_cpf_socio, lives.*
    FROM socios JOIN lives USING (cnpj)
    WHERE identificador_socio = '2'
)
SELECT n.cnpj, nome_socio, cnpj_cpf_socio, division, uf, n.opened, p.cnpj AS previous_cnpj,
    (n.opened - p.ended)::INTEGER AS gap_days
FROM ventures n JOIN ventures p USING (nome_socio, cnpj_cpf_socio, division, uf)
WHERE n.opened - p.ended BETWEEN 1 AND 365
QUALIFY row_number() OVER (PARTITION BY n.cnpj, nome_socio, cnpj_cpf_socio ORDER BY p.ended DESC, p.cnpj DESC) = 1
