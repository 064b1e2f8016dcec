WITH deliveries AS (SELECT *, unnest(generate_series(1, cycles)) AS cycle_no FROM subscriptions)
SELECT id, cycle_no::INT AS cycle_no, if(year(moved) BETWEEN 1 AND 9999, moved, NULL) AS due_at
FROM (
    SELECT id, cycle_no,
           try(from_time + CASE interval_unit
               WHEN 'hour' THEN to_hours(units)
               WHEN 'day' THEN to_hours(units * 24)
               WHEN 'week' THEN to_hours(units * 168)
               WHEN 'month' THEN to_months(units::INT)
               WHEN 'year' THEN to_years(units::INT)
           END) AS moved
    FROM (SELECT *, (cycle_no - 1) * interval_length AS units FROM deliveries)
)
