SELECT midnight::DATE AS date_day, tier, count(DISTINCT id) AS account_count
FROM generate_series(TIMESTAMP '2019-07-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY) days (midnight)
JOIN profile_history ON hist_from <= midnight AND midnight < coalesce(hist_to, 'infinity')
GROUP BY ALL
