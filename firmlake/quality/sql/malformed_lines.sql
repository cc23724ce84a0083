WITH decoded AS (
    SELECT line_id, file_name, ${decoded_line} AS line_text, string_split(line_text, '"') AS between_quotes,
        CASE ${dataset_of_file}
            WHEN 'estabelecimentos' THEN 30 WHEN 'empresas' THEN 7 WHEN 'socios' THEN 11 END AS width
    FROM delivery_lines
    WHERE octet_length(raw_bytes) > 0
), counted AS (
    SELECT *,
        len(string_split(array_to_string(list_filter(between_quotes, lambda piece, i: i % 2 = 1), ''), ';'))
            AS field_count
    FROM decoded
    WHERE width IS NOT NULL
)
SELECT line_id, file_name,
    CASE WHEN len(between_quotes) % 2 = 0 THEN 'unclosed_quote'
        WHEN field_count < width THEN 'too_few_fields'
        WHEN field_count > width THEN 'too_many_fields' END AS reason,
    field_count::INTEGER AS field_count, line_text
FROM counted
WHERE reason IS NOT NULL
