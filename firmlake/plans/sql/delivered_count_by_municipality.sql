WITH estabelecimentos AS ${delivered_establishments}, municipios AS ${delivered_municipalities}
FROM ${count_by_municipality}
