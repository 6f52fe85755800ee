"""Billing pipeline that posts all pending charges to the stored bills in one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import missing
from roomledger.desk.lines import BILL_LINE_RULE
from roomledger.desk.posting import post_and_open
from roomledger.desk.services import REQUESTED_SERVICE_RULE
from roomledger.desk.upkeep import DAMAGE_RULE
from roomledger.desk.utilities import METER_READING_RULE
from roomledger.functions.labels import full_name
from roomledger.functions.money import total
from roomledger.operators.frames import salted_null_join_condition
from roomledger.reports.payments import bill_totals
from roomledger.sources.database import Database, DirPath, Source, is_subpath

CHARGE_RULES = (BILL_LINE_RULE, METER_READING_RULE, REQUESTED_SERVICE_RULE, DAMAGE_RULE)


def billing_run(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Post manual, utility, service and damage charges along with their related records.

    Each bill's new lines are numbered in request order across all charge types, and bills are rewritten only once.
    Returns one row per bill with new lines, summarizing the additions and giving the published net total.
    """
    db = Database.open(spark, source)
    decisions, published_db = post_and_open(db, target, *CHARGE_RULES)
    bills = published_db.stored["bills"]
    previous_paths = db.stored["bills"].paths if "bills" in db.stored else []
    rewritten_bills = bills.only(
        path
        for path in bills.paths
        if not any(is_subpath(path, directory) for directory in previous_paths)
    )
    totals = bill_totals(spark, {"bills": rewritten_bills.read(spark)})
    return (
        decisions.filter(~missing("line_number"))
        .groupBy("bill_number")
        .agg(
            F.count("*").alias("added_lines"),
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
            F.zeroifnull(total("line.amount")).alias("added_amount"),
            F.zeroifnull(total("line.discount")).alias("added_discount"),
        )
        .join(totals.select("bill_number", "net_total"), "bill_number")
    )


def bill_line_recorders(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Post charges as in `billing_run`, and return each new line with its request and the employee who recorded it.

    Every job that posts bill lines also publishes this mapping to `bill_line_employees`.
    """
    decisions, published_db = post_and_open(
        Database.open(spark, source), target, *CHARGE_RULES
    )
    lines = decisions.filter(~missing("line_number")).withColumnRenamed(
        "employee_num", "recorder_num"
    )
    employee_names = published_db["employees"].select(
        "employee_num", full_name().alias("recorder_name")
    )
    return lines.join(
        employee_names,
        salted_null_join_condition(
            lines, "recorder_num", employee_names.employee_num, "request_number"
        ),
        "left",
    ).select(
        "bill_number",
        "line_number",
        "request_number",
        "kind",
        "recorder_num",
        "recorder_name",
        F.col("requested_at").alias("recorded_time"),
        "line.amount",
        "line.discount",
    )
