-- The dataset that the delivered file file_name feeds, by the register's file suffixes.
CASE regexp_extract(file_name, '^[^/]*\.([A-Z]+)$', 1)
    WHEN 'CNAECSV' THEN 'cnaes'
    WHEN 'EMPRECSV' THEN 'empresas'
    WHEN 'ESTABELE' THEN 'estabelecimentos'
    WHEN 'MOTCSV' THEN 'motivos'
    WHEN 'MUNCSV' THEN 'municipios'
    WHEN 'NATJUCSV' THEN 'natureza_juridica'
    WHEN 'PAISCSV' THEN 'paises'
    WHEN 'QUALSCSV' THEN 'qualificacoes'
    WHEN 'SOCIOCSV' THEN 'socios'
END
