-- The published label of the integer status st_cadastral.
CASE st_cadastral WHEN 1 THEN 'Nula' WHEN 2 THEN 'Ativa' WHEN 3 THEN 'Suspensa' WHEN 4 THEN 'Inapta'
    ELSE 'Baixada' END
