SELECT cnpj, razao_social FROM empresas WHERE razao_social IS NOT NULL
