WITH frequencies AS (
    SELECT column_name, v, count(*) AS n
    FROM estabelecimentos UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_rows,
    count(v) AS distinct_values,
    max(length(v))::INTEGER AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
FROM frequencies
GROUP BY column_name
