WITH spans AS (
    SELECT id, epoch_us(to_time) - epoch_us(from_time) AS micros,
           least(from_time, to_time) AS early, greatest(from_time, to_time) AS late
    FROM subscriptions
)
SELECT id, micros // 1000000 AS diff_seconds, diff_seconds // 60 AS diff_minutes,
       diff_minutes // 60 AS diff_hours, diff_hours // 24 AS diff_days,
       diff_days // 7 AS diff_weeks,
       sign(micros) * (
           date_diff('month', early, late)
           - (strftime(late, '%d %H:%M:%S.%f') < strftime(early, '%d %H:%M:%S.%f'))::INT
       ) AS diff_months,
       diff_months // 12 AS diff_years
FROM spans
