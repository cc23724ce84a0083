SELECT * FROM empresas
