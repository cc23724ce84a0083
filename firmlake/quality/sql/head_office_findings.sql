WITH sites AS (
    SELECT cnpj, count(DISTINCT cnpj_ordem) AS n,
        count(DISTINCT cnpj_ordem) FILTER (identificador_mtz_fil = '1') AS heads
    FROM estabelecimentos
    GROUP BY cnpj
)
SELECT cnpj, listed IS NOT NULL AS registered, coalesce(n, 0) AS establishments, coalesce(heads, 0) AS head_offices,
    CASE WHEN NOT registered THEN 'not_registered' WHEN establishments = 0 THEN 'no_establishment'
        WHEN head_offices = 0 THEN 'no_head_office' WHEN head_offices > 1 THEN 'several_head_offices' END AS finding
FROM sites FULL JOIN (SELECT DISTINCT cnpj, true AS listed FROM empresas) c USING (cnpj)
WHERE finding IS NOT NULL
