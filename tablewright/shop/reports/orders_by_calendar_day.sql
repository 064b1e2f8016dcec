WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS date_day
    FROM raw_orders
)
SELECT date_day, (row_number() OVER (ORDER BY date_day))::INT AS day_no,
       count(order_date) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM calendar LEFT JOIN raw_orders ON order_date = date_day
GROUP BY date_day
