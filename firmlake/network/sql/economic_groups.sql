WITH RECURSIVE links AS MATERIALIZED ${neighbouring_companies},
lowest(cnpj, group_id) USING KEY (cnpj) AS (
    SELECT cnpj, cnpj FROM (SELECT cnpj FROM socios UNION SELECT a FROM links)
    UNION ALL
    SELECT links.b, min(changed.group_id)
    FROM lowest changed
    JOIN links ON links.a = changed.cnpj
    JOIN recurring.lowest present ON present.cnpj = links.b
    WHERE changed.group_id < present.group_id
    GROUP BY links.b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
