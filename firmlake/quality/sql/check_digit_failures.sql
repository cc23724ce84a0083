WITH numbers AS (
    SELECT cnpj, cnpj_ordem, cnpj_verificador, count(*) AS row_count,
        CASE WHEN regexp_full_match(cnpj, '[0-9]{8}') AND regexp_full_match(cnpj_ordem, '[0-9]{4}')
            THEN try_cast(string_split(cnpj || cnpj_ordem, '') AS INTEGER[]) END AS digits
    FROM estabelecimentos
    GROUP BY cnpj, cnpj_ordem, cnpj_verificador
), checked AS (
    SELECT *,
        list_sum(list_transform([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], lambda w, i: w * digits[i])) % 11 AS r1,
        if(r1 < 2, 0, 11 - r1) AS d1,
        (list_sum(list_transform([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3], lambda w, i: w * digits[i]))
            + 2 * d1) % 11 AS r2,
        d1::VARCHAR || if(r2 < 2, 0, 11 - r2)::VARCHAR AS expected
    FROM numbers
)
SELECT cnpj, cnpj_ordem, cnpj_verificador, expected,
    if(expected IS NOT NULL AND regexp_full_match(cnpj_verificador, '[0-9]{2}'),
        'wrong_digits', 'bad_format') AS reason,
    row_count
FROM checked
WHERE expected IS DISTINCT FROM cnpj_verificador
