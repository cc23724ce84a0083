SELECT strftime(changed_at, '%Y-%m') AS ano_mes, change_kind, count(*) AS updates,
    avg((received_at <= changed_at + INTERVAL 1 HOUR)::INTEGER) AS within_hour,
    avg((received_at <= changed_at + INTERVAL 1 DAY)::INTEGER) AS within_day,
    avg((received_at <= changed_at + INTERVAL 7 DAY)::INTEGER) AS within_week,
    avg((received_at <= changed_at + INTERVAL 30 DAY)::INTEGER) AS within_30_days,
    max(received_at::DATE - changed_at::DATE)::INTEGER AS longest_delay_days
FROM (SELECT DISTINCT * FROM establishment_updates)
GROUP BY ALL
