WITH events AS (
    SELECT event_time::DATE AS event_day, amount,
           loaded_at > event_time::DATE + INTERVAL 30 HOUR AS is_late
    FROM shop_events
    WHERE event_time >= '2020-01-01'
)
SELECT event_day, count(*) FILTER (NOT is_late) AS rows_before, count(*) AS rows_after,
       coalesce(sum(amount) FILTER (is_late), 0)::BIGINT AS late_cents, bool_or(is_late) AS rebuilt
FROM events
GROUP BY event_day
