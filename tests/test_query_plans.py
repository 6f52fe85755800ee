"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.cli import discover_commands
from roomledger.operators.frames import build_lookup_table

REPORTS = discover_commands(reports)


@pytest.fixture
def configure(spark):
    overridden_keys = []

    def apply_settings(settings):
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
            overridden_keys.append(f"spark.sql.{name}")

    yield apply_settings
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"maxMetadataStringLength": "2000", "autoBroadcastJoinThreshold": "-1"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_forced_broadcasts_and_python_execution(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Cartesian|Broadcast|Python|Pandas|ExistingRDD",
        plan_of(REPORTS[name](spark, sample)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("room_status", "LessThanOrEqual(start_time,"),
        ("free_rooms", "GreaterThanOrEqual(check_out,"),
        ("expiring_rentals", "LessThanOrEqual(period_end,"),
        ("open_bills_at_time", "GreaterThanOrEqual(end_time,"),
        ("employees_by_payroll_range", "GreaterThanOrEqual(transaction_time,"),
        ("most_used_supplies", "EqualTo(entry_type,W)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample, plan_of, name, pushed):
    assert pushed in plan_of(REPORTS[name](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "branch_feedback_summary",
        "slow_maintenance",
        "monthly_payment_by_nationality",
        "bill_totals",
    ],
)
def test_nested_schema_pruning_skips_unused_text_fields(spark, sample, plan_of, name):
    schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(REPORTS[name](spark, sample)))
    )
    assert "array<struct" in schemas and not re.search("description|item_name", schemas)


@pytest.mark.parametrize(
    "name", ["top_monthly_transactions", "most_used_supplies", "top_wage_by_branch"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(REPORTS[name](spark, sample)))


def test_lookup_join_splits_skewed_partition(spark, configure, plan_of):
    configure({"adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configure({"adaptive.advisoryPartitionSizeInBytes": "1k"})
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") - 19_000, F.lit(0))
    )
    joined_df = skewed_df.join(
        build_lookup_table(skewed_df, ["key"], F.min("id").alias("first")),
        "key",
        "left",
    )
    assert joined_df.toArrow().num_rows == 20_000
    assert "skew=true" in plan_of(joined_df)
