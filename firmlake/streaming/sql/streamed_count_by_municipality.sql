WITH estabelecimentos AS ${delivered_establishments}
FROM ${count_by_municipality}
