"""Test layout guarantees for data files and query plans, which row comparisons cannot verify."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.errors import ConfigError, ConstraintViolationError
from tablewright.operators import joins
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.warehouse import Index, Layout, Partitioning
from tests.support import assert_rows, list_data_files, final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_file_contents(table):
    return [
        pq.ParquetFile(urlparse(path).path).read().to_pydict()
        for path in list_data_files(table)
    ]


def test_sharded_join_avoids_shuffle_after_incremental_loads(spark, database):
    left = build_table(
        database["left"], spark.range(50), Layout(shard_key="id", shards=3)
    )
    right = build_table(
        database["right"], spark.range(40), Layout(unique_key="id", shards=3)
    )
    load_batch(right, spark.range(40, 45))
    load_batch(left, spark.range(5), LoadConfig(DeleteByKey("id")))
    joined_df = joins.join_sharded(left, right)
    assert "Exchange" not in final_plan(joined_df)
    assert_rows(joined_df, [(i, i) for i in range(45)])


@pytest.mark.parametrize(
    ("hot_key", "broadcast_limit", "shuffles", "broadcasts"),
    [("1", 1000, 0, 1), ("1", 1, 2, 0), ("NULL", 1000, 0, 0)],
)
def test_hot_key_join_avoids_shuffle_when_matches_can_be_broadcast(
    spark,
    database,
    settings,
    monkeypatch,
    hot_key,
    broadcast_limit,
    shuffles,
    broadcasts,
):
    settings(NO_BROADCAST)
    monkeypatch.setattr(joins, "MAX_REPLICATED_BYTES", broadcast_limit)
    facts_df = spark.range(900).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, nullif(id, 2)) AS ref"
    )
    left = build_table(database["facts"], facts_df, Layout(shard_key="ref", shards=8))
    right = build_table(
        database["keys"], spark.range(20), Layout(shard_key="id", shards=8)
    )
    for join_sides in [(left, right), (right, left)]:
        joined_df = joins.join_sharded(*join_sides, hot_key_rows=10)
        plan = final_plan(joined_df)
        assert (plan.count(" Exchange"), plan.count("BroadcastExchange")) == (
            shuffles,
            broadcasts,
        )
        assert_rows(joined_df, facts_df.join(spark.range(20), F.expr("ref = id")))
    with pytest.raises(ConfigError):
        joins.join_sharded(left, build_table(right, spark.range(20)))


def test_files_are_sorted_and_skewed_value_is_split_across_files(
    spark, table, settings
):
    settings(NO_COALESCING)
    status_expr = "IF(id % 5 > 0, 'common', array('é', 'Z', '', NULL)[CAST(id % 4 AS INT)]) AS status"
    build_table(
        table,
        spark.range(0, 4000, 1, 16).selectExpr(status_expr),
        Layout(sort_key="status"),
    )
    files = [content["status"] for content in read_file_contents(table)]
    assert all(file == sorted(file, key=lambda v: (v is not None, v)) for file in files)
    assert sum(map(len, files)) == 4000
    assert max(map(len, files)) <= 1000


def test_partitioned_table_files_are_sorted(spark, table):
    df = spark.range(300).selectExpr("id % 3 AS grp", "hash(id) AS value")
    build_table(table, df, Layout(Partitioning("grp"), sort_key="value"))
    assert all(
        file["value"] == sorted(file["value"]) for file in read_file_contents(table)
    )


def test_lookups_on_either_index_can_skip_most_files(spark, table, settings):
    settings(NO_COALESCING | {"spark.sql.shuffle.partitions": "24"})
    df = spark.range(6000).selectExpr(
        "id % 1000 AS day", "concat('s', id % 3) AS status"
    )
    build_table(table, df, Layout(indexes=[Index("day"), Index("status", kind="hash")]))
    files = read_file_contents(table)
    assert (
        sum(min(file["day"]) <= 500 <= max(file["day"]) for file in files)
        < len(files) / 3
    )
    assert sum("s1" in file["status"] for file in files) < len(files) / 2


def test_hash_index_adds_bloom_filters(spark, database):
    df = spark.range(1000).coalesce(1)
    unindexed = build_table(database["plain"], df)
    indexed = build_table(
        database["indexed"], df, Layout(indexes=[Index("id", kind="hash")])
    )
    assert unindexed.size() + 1000 < indexed.size() < unindexed.size() + 100_000


def test_unique_index_rejects_duplicates_but_allows_nulls(table, frame):
    layout = Layout(indexes=[Index("id", unique=True)])
    build_table(table, frame("id INT", (1,), (None,), (None,)), layout)
    with pytest.raises(ConstraintViolationError):
        build_table(table, frame("id INT", (2,), (2,)), layout)
    with pytest.raises(ConstraintViolationError):
        load_batch(table, frame("id INT", (1,)))
    load_batch(table, frame("id INT", (1,), (2,)), LoadConfig(DeleteByKey("id")))
    assert_rows(table, [(1,), (2,), (None,), (None,)])


def test_collation_applies_to_all_reads_and_loads(spark, table, frame):
    schema = "name STRING, city STRING"
    build_table(
        table,
        frame(schema, ("Ünal", "X"), ("Unal", "x")),
        Layout(collation="UTF8_LCASE"),
    )
    load_batch(table, frame(schema, ("ünal", "X")), LoadConfig(DeleteByKey("name")))
    matched_df = spark.newSession().sql(f"SELECT name FROM {table} WHERE city = 'x'")
    assert_rows(matched_df, [("ünal",), ("Unal",)])
    evolved_df = frame(f"{schema}, street STRING", ("a", "b", "High St"))
    load_batch(table, evolved_df, LoadConfig(on_schema_change="append_new_columns"))
    assert table.read().filter("street = 'HIGH ST'").count() == 1


def test_replicated_table_is_broadcast_only_within_size_limit(
    spark, table, settings, monkeypatch
):
    settings(NO_BROADCAST)
    compressible_df = spark.range(100).selectExpr("id", "repeat('x', 5000) AS text")
    build_table(table, compressible_df, Layout(replicated=True))
    facts_df = spark.range(100).selectExpr("id % 5 AS id")
    plan = final_plan(joins.join_replicated(facts_df, table, "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(joins, "MAX_REPLICATED_BYTES", 10 * table.size())
    assert "Broadcast" not in final_plan(joins.join_replicated(facts_df, table, "id"))


def test_invalid_layouts_are_rejected(spark, table):
    with pytest.raises(ConfigError):
        Layout(replicated=True, shard_key="id")
    with pytest.raises(ConfigError):
        Index("id", kind="bitmap")
    for layout in [
        Layout(sort_key="x"),
        Layout(shard_key="x"),
        Layout(indexes=[Index("x")]),
    ]:
        with pytest.raises(ConfigError):
            build_table(table, spark.range(1), layout)
    with pytest.raises(ConfigError, match="reserved"):
        build_table(table, spark.range(1).toDF("tw_part"))
    assert not table.exists()
