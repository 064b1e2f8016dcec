WITH winners AS (
    SELECT user_id, event_time, hist_id, tier
    FROM (SELECT DISTINCT user_id, event_time FROM shop_events)
    JOIN profile_history ON id = user_id
    WHERE hist_from <= event_time
      AND (hist_to > event_time OR hist_to IS NULL OR hist_to = '2099-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_time
        ORDER BY hist_from DESC, hist_id DESC, tier DESC NULLS LAST
    ) = 1
)
SELECT id AS event_id, user_id, event_time, hist_id, tier
FROM shop_events LEFT JOIN winners USING (user_id, event_time)
