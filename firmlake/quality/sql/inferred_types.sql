WITH cells AS (
    SELECT 'estabelecimentos' AS dataset, * FROM estabelecimentos UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'empresas', * FROM empresas UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'socios', * FROM socios UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
)
SELECT dataset, column_name, count(v) AS filled,
    count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]{1,18}')) AS integers,
    count(*) FILTER (regexp_full_match(v, '[+-]?0[0-9]{1,17}')) AS zero_padded,
    CASE WHEN filled = 0 OR integers < filled THEN 'string'
        WHEN count(try_cast(v AS INTEGER)) = filled THEN 'int' ELSE 'bigint' END AS inferred_type,
    inferred_type <> 'string' AND zero_padded > 0 AS loses_zeros
FROM cells
GROUP BY dataset, column_name
