WITH decoded AS (
    SELECT ${dataset_of_file} AS dataset, ${decoded_line} AS line
    FROM (FROM delivery_lines UNION ALL FROM delivery_list_lines)
    WHERE octet_length(raw_bytes) > 0
), terminated AS (
    SELECT dataset, line || repeat('"', (length(line) - length(replace(line, '"', ''))) % 2) || ';' AS line
    FROM decoded
    WHERE dataset IS NOT NULL
)
SELECT dataset,
    list_transform(
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    )[1:CASE dataset WHEN 'estabelecimentos' THEN 30 WHEN 'socios' THEN 11 WHEN 'empresas' THEN 7 ELSE 2 END] AS f
FROM terminated
