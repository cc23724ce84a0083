WITH counts AS (
    SELECT coalesce(status_before, 'Ausente') AS status_before, coalesce(status_after, 'Ausente') AS status_after,
        count(*) AS establishments
    FROM ${before_and_after} s
    WHERE s.status_before IS NOT NULL OR s.status_after IS NOT NULL
    GROUP BY ALL
)
SELECT *, establishments / sum(establishments) OVER (PARTITION BY status_before) AS share FROM counts
