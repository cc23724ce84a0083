SELECT changed_at::DATE AS change_day, upper(uf) AS uf, ${status_label} AS status, count(*) AS updates,
    count(*) FILTER (change_kind = 'I') AS openings,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates
FROM (SELECT * REPLACE (try_cast(st_cadastral AS INTEGER) AS st_cadastral) FROM ${usable_updates})
WHERE change_kind <> 'D'
GROUP BY ALL
