WITH sites AS ${active_establishments},
homes AS (
    SELECT cnpj, first(uf ORDER BY cnpj_ordem, uf) AS home_uf FROM sites WHERE identificador_mtz_fil = '1' GROUP BY cnpj
), flows AS (
    SELECT home_uf, uf AS branch_uf, count(DISTINCT (cnpj, cnpj_ordem)) AS branches, count(DISTINCT cnpj) AS companies
    FROM sites JOIN homes USING (cnpj)
    WHERE identificador_mtz_fil = '2'
    GROUP BY ALL
)
SELECT *, branches / sum(branches) OVER (PARTITION BY home_uf) AS share FROM flows
