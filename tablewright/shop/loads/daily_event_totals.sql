-- A day is last written by the run of the next morning, or by the first or last run there is.
WITH events AS (
    SELECT *, event_time::DATE AS event_day,
           least(greatest(event_time::DATE + 1, '2020-01-25'), '2020-01-29') + INTERVAL 6 HOUR
               AS run_at
    FROM shop_events
    WHERE event_time >= '2020-01-01' AND event_time < '2020-01-30'
)
SELECT event_day, kind, count(*) AS event_count, sum(amount)::BIGINT AS amount_cents, run_at
FROM events
WHERE loaded_at <= run_at
GROUP BY event_day, kind, run_at
