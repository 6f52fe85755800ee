"""Charges on existing bills.

Every charge rule outputs the same columns: `bill_number`, that bill's `last_line`, and the `line` struct.
Any combination of these rules can therefore be applied together, sharing one line number sequence per bill.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk.checks import (
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
)
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import max_line_number


def bill_line(item_name: Column, amount: Column, status: Column) -> Column:
    """Build the `line` struct for a charge, using the request's discount and timestamp."""
    return F.struct(
        F.substring(item_name, 1, tariffs.MAX_ITEM_NAME_LENGTH).alias("item_name"),
        amount.alias("amount"),
        F.col("discount"),
        status.alias("status"),
        F.col("requested_at").alias("line_time"),
    ).alias("line")


def build_requested_bill_line() -> Column:
    return bill_line(F.col("item_name"), F.col("amount"), F.col("status"))


def record_lines(posting: Posting, requests: DataFrame) -> None:
    charges = requests.filter(~missing("line_number"))
    posting.add(
        "bill_lines",
        charges.select("request_number", "bill_number", "line_number", "line.*"),
    )
    posting.add("bill_line_employees", charges)


def _validate_bill_lines(posting: Posting, requests: DataFrame) -> DataFrame:
    last_line = max_line_number().alias("last_line")
    lines = join_lookup(
        requests, "_bill", posting.records("bills"), ["bill_number"], [last_line]
    )
    lines = lines.select("*", "_bill.last_line", build_requested_bill_line())
    return set_reject_reason(lines, unknown_bill=missing("_bill"))


BILL_LINE_RULE = Rule(
    kinds=["bill_line"],
    arguments=[
        "bill_number",
        "item_name",
        "amount",
        "discount",
        "status",
        "employee_num",
    ],
    check=_validate_bill_lines,
    record=record_lines,
    draws=["line_number"],
)


def bill_line_posting(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Append manually entered lines to bills, continuing from each bill's highest line number.

    Reject reasons: `unknown_bill`.
    """
    decisions = post_requests(Database.open(spark, source), target, BILL_LINE_RULE)
    return select_results(decisions, "bill_number", "line_number", "line.*")
