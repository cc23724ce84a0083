SELECT owner AS a, owned AS b FROM ${ownership_links}
UNION SELECT owned, owner FROM ${ownership_links}
UNION SELECT x.cnpj, y.cnpj
FROM socios x JOIN socios y USING (identificador_socio, nome_socio, cnpj_cpf_socio)
WHERE identificador_socio = '2'
