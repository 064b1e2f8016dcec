"""A copy of the shop tables with added skew and edge cases that still satisfy their constraints.

All added rows are synthetic test data, including the deliberately malformed CSV and JSON text.
"""

import duckdb

from tablewright.shop.sources import SCHEMAS

# Every second row is duplicated under a single hot key, which then holds a third of the table.
HOT_KEYS = {
    "raw_orders": "7 AS user_id",
    "raw_payments": "7 AS order_id",
    "order_batches": "7 AS id",
    "visit_batches": "'S' AS state, 'C' AS county, 'T' AS city",
    "profile_history": "7 AS id",
    "shop_events": "7 AS user_id",
}

EDGE_CASE_ROWS_SQL = r"""
INSERT INTO raw_customers VALUES
    (7, 'two' || chr(10) || 'lines', 'cr' || chr(13) || chr(10) || 'lf'), (NULL, NULL, NULL),
    (-1, '\N', '"'), (-2, '#', '\'), (-3, ' ', ''), (-3, ' ', '');
INSERT INTO raw_orders VALUES
    (NULL, NULL, NULL, NULL), (-1, -1, '2020-02-29', ''), (-2, -2, NULL, 'placed'),
    (NULL, -3, '2020-01-26', 'Retourné');
INSERT INTO raw_payments VALUES
    (NULL, -1, 'coupon', NULL), (NULL, -2, '', 9000000000000000001), (NULL, -2, '', -1),
    (-5, -2, 'a,b', 0), (-6, -4, NULL, 1), (-7, -5, '', 1);
INSERT INTO order_batches VALUES
    (-1, -1, NULL, NULL, NULL, NULL, 1, '2019-12-04'),
    (-1, NULL, NULL, NULL, NULL, 1, 9, '2020-01-29'),
    (-2, -2, '2020-01-01', 'placed', 'web', 2147483647, 9, '2020-01-29'),
    (-2, -2, '2020-01-01', 'placed', 'web', 2147483647, 9, '2020-01-29');
INSERT INTO order_extracts VALUES
    (1, NULL, NULL, NULL, '2020-01-10 00:00:00.25'), (-1, 1, NULL, '', '2020-01-10 00:00:00.25');
INSERT INTO profile_extracts (id, first_name, email, tier, updated_at, extracted_at) VALUES
    (-1, 'a', 'a@example.org', 'basic', NULL, '2020-01-01 02:00'),
    (-1, 'a', 'a@example.org', 'staff', '2020-01-05', '2020-01-08 02:00'),
    (-2, '', '', NULL, '2021-01-01 00:00:00.12', '2020-01-01 02:00'),
    (-2, '', '', NULL, '2019-01-01', '2020-01-15 02:00'),
    (-2, '', '', NULL, '2019-01-01', '2020-01-15 02:00'),
    (-3, NULL, NULL, NULL, NULL, '2020-01-25 00:00:00.5'),
    (-2, '', '', NULL, '2019-06-01', '2020-01-29 02:00');
INSERT INTO profile_history VALUES
    (-2, NULL, NULL, 'x', NULL, '2019-01-01', NULL),
    (-2, NULL, 'basic', 'x', NULL, '2019-01-01', NULL),
    (-2, NULL, 'staff', 'x', NULL, '2019-07-01', '2099-12-31'),
    (-2, NULL, 'staff', 'y', NULL, '2019-08-01', '2019-08-01'),
    (7, NULL, 'staff', 'z', NULL, '2020-01-10', '2020-01-12 06:00:00.000001');
INSERT INTO shop_events VALUES
    (-1, -2, '2019-03-01', NULL, NULL, NULL, 100000000000000, '{"a": 1} x', '2020-01-01'),
    (-2, -2, '2020-01-10 06:00', 'probe', '', NULL, 32767, '[1,]', '2020-01-25 06:00'),
    (-3, -2, '2020-01-14', 'probe', ',,', NULL, NULL, ' null ', '2020-01-25'),
    (-4, -3, '2020-01-20', 'cart', NULL, NULL, 0, '1, 2', '2020-01-22'),
    (-5, -4, '9999-12-31 23:59:59', 'purchase', NULL, false, NULL, 'NaN', '2020-01-29');
INSERT INTO subscriptions VALUES
    (-1, 1, '2020-01-31 12:00', '2020-02-29 12:00', 2147483647, 'week', 3, true,
     'a:::b', '::', '+0000000000012', '9999999999.995', ' TRUE ', '0000-01-01'),
    (-2, 1, '2020-03-31', '2020-02-29 00:00:00.000001', -2147483648, 'year', 2, false,
     '', '', '1' || chr(10), '-0.005', 'yes', '2019-02-29'),
    (-3, 1, '2020-03-08 02:30', '2020-03-08 02:30', 1, 'hour', 20003, NULL,
     'a\Eb\E', '\E', chr(9) || '1', '.5', 't', '2020-1-1'),
    (-4, 1, '0001-02-28', '9999-12-31 23:59:59.999999', -1, 'month', 4, NULL,
     NULL, '', '-2147483648', '1e2', '0', '0001-01-01'),
    (-5, 1, '2020-01-01', NULL, 1, 'minute', 1, NULL,
     'x', NULL, '', '1.', '', '2020-01-01 00:00:00');
INSERT INTO csv_lines VALUES
    ('odd name%2B=+.csv', 3, 'contacts', '1,\,"a""b,c", ,2020-01-01 00:00:00.123456'),
    ('odd name%2B=+.csv', 4, 'contacts', ',"",,,'),
    ('odd name%2B=+.csv', 5, 'contacts', '+1,a,b,c,'),
    ('odd name%2B=+.csv', 6, 'contacts', '1,a,b,c,2020-01-01'),
    ('odd name%2B=+.csv', 7, 'contacts', '1,a,b,c,2020-01-01 24:00:00'),
    ('001', 2, 'leads', 'contact_id|first_name|email|ip_address|birthday'),
    ('gaps.csv', 1, 'leads', 'contact_id|first_name|email|ip_address|birthday'),
    ('gaps.csv', 5, 'leads', '"a|b"||||'),
    ('gaps.csv', 9, 'leads', ' '),
    ('_v.csv', 2, 'vouchers', 'x,007,maybe,"",2019-02-29 00:00:00,1,today,2020-01-01,1.234');
"""


def write_edge_case_dataset(source_dir, output_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        for name, hot_key in HOT_KEYS.items():
            connection.execute(
                f"INSERT INTO {name} SELECT * REPLACE ({hot_key}) FROM {name} WHERE rowid % 2 = 0"
            )
        connection.execute(EDGE_CASE_ROWS_SQL)
        for name in SCHEMAS:
            connection.execute(f"COPY {name} TO '{output_dir}/{name}.parquet'")
