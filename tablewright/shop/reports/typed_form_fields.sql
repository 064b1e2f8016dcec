WITH stripped AS (SELECT id, trim(COLUMNS('_text$'), ' ') FROM subscriptions)
SELECT id,
       if(regexp_full_match(seats_text, '[+-]?[0-9]+'), try_cast(seats_text AS INT), NULL) AS seats,
       if(regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?'),
          try_cast(price_text AS DECIMAL(12, 2)), NULL) AS price,
       CASE
           WHEN lower(trial_text) IN ('true', '1') THEN true
           WHEN lower(trial_text) IN ('false', '0') THEN false
       END AS trial,
       if(regexp_full_match(signup_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND signup_text >= '0001',
          try_cast(signup_text AS DATE), NULL) AS signup_date
FROM stripped
