WITH keys AS (
    SELECT extracted_at, unnest(['id', 'email', 'id_first_name']) AS key_name,
           unnest([id::VARCHAR, email, id || ':' || first_name]) AS key_value
    FROM (SELECT DISTINCT * FROM profile_extracts)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY extracted_at, key_name, key_value) AS holders FROM keys
)
SELECT extracted_at, key_name, count(*) AS source_rows,
       count(*) FILTER (key_value IS NULL) AS null_key_rows,
       count(DISTINCT key_value) FILTER (holders > 1) AS repeated_keys,
       null_key_rows + repeated_keys = 0 AS accepted
FROM sized
GROUP BY extracted_at, key_name
