SELECT uf, count(*) AS Total FROM ${valid_establishments} GROUP BY ALL
