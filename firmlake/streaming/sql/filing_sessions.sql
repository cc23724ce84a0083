WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY cnpj ORDER BY changed_at) + INTERVAL 30 MINUTES AS starts
    FROM (SELECT DISTINCT * FROM establishment_updates)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cnpj ORDER BY changed_at) AS session FROM marked
)
SELECT cnpj, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS updates,
    count(DISTINCT cnpj_ordem) AS establishments, count(*) FILTER (change_kind = 'D') AS removals
FROM numbered
GROUP BY cnpj, session
