SELECT user_id, array_to_string(string_split(paths, ',')[:5], ',') AS first_paths
FROM (
    SELECT user_id, string_agg(url_path, ',' ORDER BY event_time NULLS FIRST, id, url_path) AS paths
    FROM shop_events
    GROUP BY user_id
)
