"""Payroll reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF
from roomledger.functions.filters import equals
from roomledger.functions.labels import MANAGER, full_name, has_role
from roomledger.functions.money import total
from roomledger.functions.times import as_date, week_number, week_start
from roomledger.operators.frames import top_n_per_group
from roomledger.sources.database import Database, Source
from roomledger.sources.views import get_transactions

YEAR_START = date(AS_OF.year, 1, 1)
YEAR_END = date(AS_OF.year, 12, 31)


def employee_payroll(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    year: int | None = None,
    week: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return wage payments with the employee, the employee's branch and the business week."""
    db = Database.open(spark, source)
    return (
        get_transactions(db, "wage", first_day, last_day)
        .join(
            db["employees"].select(
                "employee_num", "branch_number", full_name(), "daily_wage"
            ),
            "employee_num",
        )
        .select(
            "transaction_number",
            "employee_num",
            "branch_number",
            "full_name",
            "daily_wage",
            "amount",
            "transaction_time",
            F.year("transaction_time").alias("year"),
            week_number("transaction_time").alias("week"),
        )
        .filter(
            equals("branch_number", branch)
            & equals("year", year)
            & equals("week", week)
        )
    )


def payroll_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each branch's payroll by day, business week and month. Weeks and months roll up the daily totals."""
    start_by_grain = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        employee_payroll(spark, source)
        .filter(F.col("amount").isNotNull() & F.col("transaction_time").isNotNull())
        .groupBy("branch_number", as_date("transaction_time").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
        .select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period_start", "branch_number")
        .agg(
            F.sum("payments").alias("payment_count"), total("paid").alias("total_paid")
        )
        .withColumn(
            "avg_paid", F.col("total_paid").cast("double") / F.col("payment_count")
        )
    )


def _total_pay_per_employee(db: Database, first_day: date, last_day: date) -> DataFrame:
    wage_totals = (
        get_transactions(db, "wage", first_day, last_day)
        .filter(F.col("amount").isNotNull())
        .groupBy("employee_num")
        .agg(F.count("*").alias("payment_count"), total("amount").alias("total_paid"))
    )
    return (
        db["employees"]
        .select("employee_num", full_name(), "branch_number")
        .join(wage_totals, "employee_num")
    )


def period_payroll(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Return each branch's total wages for a period, with averages per payment and per paid employee."""
    total_paid = F.col("total_paid").cast("double")
    return (
        _total_pay_per_employee(Database.open(spark, source), first_day, last_day)
        .groupBy("branch_number")
        .agg(
            F.count("*").alias("employee_count"),
            F.sum("payment_count").alias("payment_count"),
            total("total_paid").alias("total_paid"),
        )
        .withColumn("avg_payment", total_paid / F.col("payment_count"))
        .withColumn("avg_per_employee", total_paid / F.col("employee_count"))
    )


def employees_by_payroll_range(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
    at_least: Decimal = Decimal(10000),
    at_most: Decimal = Decimal(30000),
) -> DataFrame:
    """Return employees whose total pay for a period is between `at_least` and `at_most`, inclusive."""
    wage_totals = _total_pay_per_employee(
        Database.open(spark, source), first_day, last_day
    )
    return wage_totals.filter(F.col("total_paid").between(at_least, at_most))


def top_wage_by_branch(
    spark: SparkSession, source: Source, *, branch: int | None = None
) -> DataFrame:
    """Return each branch's highest wage payment, its recipient and how many times they received that amount.

    A payment is attributed to the approving manager's branch. Ties are broken by the lowest employee number.
    """
    db = Database.open(spark, source)
    employees = db["employees"]
    managers = employees.filter(
        has_role(MANAGER)
        & F.col("branch_number").isNotNull()
        & equals("branch_number", branch)
    ).select(F.col("employee_num").alias("manager_num"), "branch_number")
    recipients = employees.select("employee_num", full_name(), "nickname", "gender")
    payment_counts = (
        get_transactions(db, "wage")
        .filter(F.col("amount").isNotNull())
        .join(managers, "manager_num")
        .groupBy("branch_number", "employee_num", "amount")
        .agg(F.count("*").alias("payment_count"))
        .join(recipients, "employee_num")
    )
    top_payments = top_n_per_group(
        payment_counts, ["branch_number"], [F.desc("amount"), F.asc("employee_num")], 1
    )
    return top_payments.select(
        "branch_number", *recipients.columns, "amount", "payment_count"
    )
