WITH counts AS (
    SELECT cod_municipio, left(cod_cnaes, 2) AS division, count(*) AS total FROM ${active_establishments} GROUP BY ALL
), shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY cod_municipio) AS local_share,
        sum(total) OVER (PARTITION BY division) / sum(total) OVER () AS national_share
    FROM counts
)
SELECT *, local_share / national_share AS location_quotient,
    sum(local_share * local_share) OVER (PARTITION BY cod_municipio) AS concentration
FROM shares
