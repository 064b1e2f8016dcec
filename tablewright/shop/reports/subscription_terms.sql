SELECT id, auto_renew::VARCHAR AS renew_text,
       if(interval_unit != '', interval_unit, 'month') AS unit_or_default,
       CASE
           WHEN to_time IS NULL THEN 'open'
           WHEN to_time < from_time THEN 'reversed'
           ELSE 'closed'
       END AS term,
       from_time IS NOT DISTINCT FROM to_time AS same_times
FROM subscriptions
