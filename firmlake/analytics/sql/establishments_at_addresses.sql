SELECT *
FROM (
    SELECT * REPLACE (
        regexp_replace(trim(upper(logradouro), ' '), ' +', ' ', 'g') AS logradouro,
        regexp_replace(trim(upper(numero), ' '), ' +', ' ', 'g') AS numero)
    FROM ${valid_establishments}
)
WHERE logradouro <> '' AND numero NOT IN ('', 'S/N', 'SN')
