SELECT DISTINCT o.update_id AS opening_id, c.update_id AS closure_id, cnpj, cnpj_ordem, o.cod_municipio,
    o.changed_at AS opened_at, c.changed_at AS closed_at
FROM establishment_updates o JOIN establishment_updates c USING (cnpj, cnpj_ordem)
WHERE o.change_kind = 'I' AND c.change_kind = 'U' AND c.st_cadastral = '08'
    AND c.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 720 HOURS
