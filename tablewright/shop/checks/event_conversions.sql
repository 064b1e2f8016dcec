-- DuckDB's JSON parser also takes trailing commas, NaN and Infinity, so those are ruled out apart.
WITH checked (column_name, target_type, value_count, bad_count) AS (
    SELECT 'payload', 'json', count(payload),
           count(*) FILTER (
               NOT json_valid(payload)
               OR regexp_matches(
                   regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
               )
           )
    FROM shop_events
    UNION ALL
    SELECT 'amount', 'smallint', count(amount), count(*) FILTER (amount < -32768 OR amount > 32767)
    FROM shop_events
    UNION ALL
    SELECT 'amount', 'decimal(18,4)', count(amount), count(*) FILTER (abs(amount::HUGEINT) >= 1e14)
    FROM shop_events
    UNION ALL
    SELECT 'is_mobile', 'tinyint', count(is_mobile), 0 FROM shop_events
    UNION ALL
    SELECT 'event_time', 'date', count(event_time), 0 FROM shop_events
)
SELECT *, bad_count = 0 AS converted FROM checked
