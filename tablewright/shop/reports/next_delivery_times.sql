SELECT id, if(year(moved) BETWEEN 1 AND 9999, moved, NULL) AS next_time
FROM (
    SELECT id,
           try(from_time + CASE interval_unit
               WHEN 'hour' THEN to_hours(units)
               WHEN 'day' THEN to_hours(units * 24)
               WHEN 'week' THEN to_hours(units * 168)
               WHEN 'month' THEN to_months(units::INT)
               WHEN 'year' THEN to_years(units::INT)
           END) AS moved
    FROM (SELECT *, interval_length::BIGINT AS units FROM subscriptions)
)
