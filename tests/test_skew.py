"""Test that AQE splits skewed joins when one key has a third of the rows and broadcast is off."""

import pytest

from tablewright.history import Snapshot, first_versions, join_as_of, next_history
from tablewright.operators.deletions import DeleteByKey
from tablewright.shop.marts.models import enrich_orders_with_payments
from tablewright.skew import skew_join_aggregate, skew_semi_join, skew_anti_join
from tests.support import final_plan, jan

SPEC = Snapshot("id", track="amount")

JOINS = {
    "summary": lambda left, right: skew_join_aggregate(
        left, right.groupBy("id").count(), "id"
    ),
    "semi, then grouped": lambda left, right: skew_semi_join(left, right, "id")
    .groupBy("id")
    .sum(),
    "anti": lambda left, right: skew_anti_join(left, right, "id"),
    "keyed load": lambda left, right: DeleteByKey("id", "amount > 0").kept(left, right),
    "order mart": lambda left, right: enrich_orders_with_payments(
        left.selectExpr("id AS order_id", "amount AS customer_id"),
        right.selectExpr("id AS order_id", "'coupon' AS payment_method", "amount"),
    ),
    "inherited history": lambda left, right: next_history(
        first_versions(left, Snapshot(["id", "amount"], track="amount"), jan(1)),
        right.dropDuplicates(["id"]),
        SPEC,
        jan(2),
        one_open=False,
    ),
    "as of": lambda left, right: join_as_of(
        left.selectExpr("id", "amount AS size", "TIMESTAMP_NTZ '2020-01-05' AS at"),
        first_versions(right.dropDuplicates(["id"]), SPEC, jan(1)),
        on="id",
        at="at",
        key="id",
        take="amount",
    ),
}


@pytest.mark.parametrize("name", JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, settings, name):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )

    def make_skewed_df(num_rows):
        df = spark.range(0, num_rows, 1, 8)
        return df.selectExpr("IF(id % 3 = 0, 0, id) AS id", "hash(id) AS amount")

    assert "skew=true" in final_plan(
        JOINS[name](make_skewed_df(12_000), make_skewed_df(600))
    )
