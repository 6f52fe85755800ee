"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from roomledger.operators.salting import Salting
from tests.support import rows


def make_skewed_df(spark, hot_key, row_count):
    return spark.range(row_count).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(60).selectExpr(
        "id", "int(nullif(id % 6, 5)) - 1 AS key", "id % 4 > 0 AS side"
    )
    fact_df = fact_df.union(fact_df)
    lookup_df = spark.sql(
        "VALUES (-1L, true, 1), (-1, true, 2), (0, true, 3), (null, true, 4)"
    )
    lookup_df = lookup_df.toDF("key", "side", "value")
    join_keys = ["key", "side"]
    expected_df = fact_df.join(lookup_df, join_keys, how)
    salting = Salting({-1: 4, 2: 3, None: 5, 99: 2})
    joined_df = salting.join(fact_df, lookup_df, join_keys, how, spread_by="id")
    assert (
        joined_df.dtypes == expected_df.dtypes
        and rows(joined_df) == rows(expected_df) != []
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        Salting({}).join(spark.range(1), spark.range(1), ["id"], "full", spread_by="id")


def test_only_hot_keys_above_row_threshold_are_salted(spark):
    assert Salting.sampled(make_skewed_df(spark, 7, 3000), "key").parts == {}
    assert Salting.sampled(make_skewed_df(spark, 7, 0), "key").parts == {}
    ((key, bucket_count),) = Salting.sampled(
        make_skewed_df(spark, 7, 3_000_000), "key"
    ).parts.items()
    assert key == 7 and 17 <= bucket_count <= 23


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    fact_df = make_skewed_df(spark, hot_key, 9000)
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    joined_df = Salting.sampled(fact_df, "key").join(
        fact_df, lookup_df, ["key"], "left", spread_by="id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500
