"""Check which columns the desk jobs shuffle. Request rows are wide, so every pass over them is expensive."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roomledger import Database
from roomledger.desk.checks import set_reject_reason, missing
from roomledger.desk.posting import Rule, post_requests
from roomledger.plans.replay import desk_request_replay
from tests.support import request, rows, write_database


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        captured_plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return captured_plans


def count_shuffles_with_column(column, plans):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


def test_replay_deduplicates_without_shuffling_all_columns(spark, tmp_path, plans):
    # The phone numbers are synthetic.
    requests = (
        [request(7, "guest", phone="07")] * 3
        + [request(5, "guest")] * 2
        + [request(2, "guest", phone="02")]
    )
    summary_df = desk_request_replay(
        spark, write_database(tmp_path, {"desk_requests": requests})
    )
    assert rows(summary_df, "request_number", "record_number") == [
        (2, 1),
        (5, None),
        (7, 2),
    ]
    assert count_shuffles_with_column("phone", plans) == 1
    assert count_shuffles_with_column("meter", plans) == 0


@pytest.mark.usefixtures("as_if_large")
def test_record_and_line_numbering_scans_and_shuffles_requests_once(
    spark, tmp_path, plans
):
    def validate(_, requests_df):
        return set_reject_reason(
            requests_df.withColumn("last_line", F.lit(4)),
            unknown_bill=missing("bill_number"),
        )

    rule = Rule(
        ["bill_line"],
        ["bill_number", "item_name"],
        validate,
        lambda *_: None,
        ["record_number", "line_number"],
    )
    requests = [
        request(n, "bill_line", bill_number=[1, 2, None][n % 3], item_name=f"item {n}")
        for n in range(60)
    ]
    result_df = post_requests(
        Database.open(spark, write_database(tmp_path, {"desk_requests": requests})),
        None,
        rule,
    )
    assert rows(
        result_df, "request_number", "item_name", "record_number", "line_number"
    ) == [
        (
            n,
            f"item {n}",
            *((None, None) if n % 3 == 2 else (n - n // 3 + 1, n // 3 + 5)),
        )
        for n in range(60)
    ]
    (numbering_plan,) = (plan for plan in plans if ") Window" in plan)
    assert count_shuffles_with_column("item_name", [numbering_plan]) == 1
    assert len(re.findall(r"ReadSchema: .*item_name", numbering_plan)) == 1
