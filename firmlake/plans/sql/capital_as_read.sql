SELECT cnpj, capital_social AS delivered, ${capital_number} AS capital_social FROM empresas
