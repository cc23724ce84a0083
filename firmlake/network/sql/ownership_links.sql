SELECT DISTINCT left(cnpj_cpf_socio, 8) AS owner, cnpj AS owned
FROM socios
WHERE identificador_socio = '1' AND regexp_full_match(cnpj_cpf_socio, '[0-9]{14}')
