SELECT id, date_trunc('hour', from_time) AS hour_start, from_time::DATE AS day_start,
       date_trunc('month', from_time)::DATE AS month_start,
       date_trunc('quarter', from_time)::DATE AS quarter_start,
       date_trunc('year', from_time)::DATE AS year_start,
       (month_start + INTERVAL 1 MONTH)::DATE - 1 AS month_end,
       (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       (year_start + INTERVAL 1 YEAR)::DATE - 1 AS year_end
FROM subscriptions
