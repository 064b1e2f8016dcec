WITH nets AS (SELECT order_id AS id, sum(amount) AS net FROM raw_payments GROUP BY order_id)
SELECT user_id, count(id) AS order_count,
       string_agg(id::TEXT, '; ' ORDER BY order_date DESC NULLS LAST, id DESC) AS order_trail,
       array_to_string(
           (list(id ORDER BY abs(coalesce(net, 0)) DESC, id) FILTER (id IS NOT NULL))[:3], '; '
       ) AS largest_orders
FROM raw_orders LEFT JOIN nets USING (id)
WHERE user_id IS NOT NULL
GROUP BY user_id
