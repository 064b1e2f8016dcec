WITH stg_orders AS (
    SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders
),
described (relation_name, column_name, position, duckdb_type) AS (
    SELECT 'raw_customers', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM raw_customers)
    UNION ALL
    SELECT 'raw_orders', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM raw_orders)
    UNION ALL
    SELECT 'raw_payments', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM raw_payments)
    UNION ALL
    SELECT 'shop_events', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM shop_events)
    UNION ALL
    SELECT 'subscriptions', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM subscriptions)
    UNION ALL
    SELECT 'stg_orders', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE FROM stg_orders)
),
counted (relation_name, row_count, column_name, value_count) AS (
    SELECT 'raw_customers', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_customers) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'raw_orders', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_orders) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'raw_payments', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_payments) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'shop_events', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_events) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'subscriptions', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM subscriptions) ON * EXCLUDE (n))
    UNION ALL
    SELECT 'stg_orders', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM stg_orders) ON * EXCLUDE (n))
)
SELECT relation_name, if(relation_name = 'stg_orders', 'view', 'table') AS kind, column_name,
       position::INT AS column_index,
       CASE duckdb_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(duckdb_type)
       END AS column_type,
       row_count, row_count - value_count AS null_count
FROM described JOIN counted USING (relation_name, column_name)
