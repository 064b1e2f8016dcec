SELECT id, first_name, last_name
FROM raw_customers c
WHERE NOT EXISTS (FROM raw_orders WHERE user_id = c.id)
  AND EXISTS (
      FROM shop_events
      WHERE user_id = c.id
        AND event_time BETWEEN '2020-01-10' AND '2020-01-20'
        AND (kind IN ('cart', 'purchase') AND amount IS NOT NULL OR url_path LIKE '/search%')
  )
