"""Guest billing and payment reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.defaults import AS_OF, SUMMARY_FIRST_DAY, SUMMARY_LAST_DAY
from roomledger.functions import lists
from roomledger.functions.filters import equals
from roomledger.functions.labels import full_name
from roomledger.functions.money import SUBTOTAL_TYPE, TOTAL_TYPE, sum_array, mean, total
from roomledger.functions.times import age, timestamp_literal, year_and_month
from roomledger.operators.frames import salted_null_join_condition, top_n_per_group
from roomledger.operators.running import order_by_time, running
from roomledger.sources.database import Database, Source
from roomledger.sources.views import max_line_number, party, get_transactions

HIGH_SEASON_MONTHS = (11, 12, 1, 2)

# Aging buckets: output column name -> inclusive range of bill ages in days.
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_60": (31, 60),
    "days_61_90": (61, 90),
    "days_over_90": (91, 2**31 - 1),
}


def _with_payment(bills: DataFrame, paid: DataFrame) -> DataFrame:
    """Left join bills to their transactions. Unmatched bills get nulls, including for `transaction_number`."""
    bills = bills.withColumnRenamed("transaction_number", "settled_by")
    return bills.join(
        paid,
        salted_null_join_condition(
            bills, "settled_by", F.col("transaction_number"), "bill_number"
        ),
        "left",
    )


def top_monthly_transactions(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 10,
    branch: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the bills with the largest payments per branch and month.

    Bills that share a transaction each report its full amount. Unpaid bills are ranked under a null month.
    """
    db = Database.open(spark, source)
    rentals = (
        db["rentals"]
        .filter(equals("branch_number", branch))
        .select("rental_number", "branch_number")
    )
    year_month_cols = year_and_month("transaction_time")
    transactions = db["money_transactions"].select(
        "transaction_number", "amount", *year_month_cols
    )
    payments = (
        _with_payment(db["bills"].join(rentals, "rental_number"), transactions)
        .filter(equals("year", year) & equals("month", month))
        .join(db["guests"].select("guest_num", full_name(), "nationality"), "guest_num")
    )
    group_cols = ["branch_number", "year", "month"]
    order_cols = [
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("transaction_number"),
        F.asc("bill_number"),
    ]
    return top_n_per_group(payments, group_cols, order_cols, top).select(
        "bill_number",
        *group_cols,
        "ranking",
        "transaction_number",
        "amount",
        "guest_num",
        "full_name",
        "nationality",
    )


def payment_by_demographic(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the average and total bill amount by the payer's nationality and birth date.

    Gender counts cover all guests of the nationality. Nationalities with no male or no female guests are excluded.
    """
    db = Database.open(spark, source)
    guests = db["guests"]
    gender_counts = (
        guests.groupBy("nationality")
        .agg(
            F.count_if(F.col("gender") == "M").alias("male_count"),
            F.count_if(F.col("gender") == "F").alias("female_count"),
        )
        .filter((F.col("male_count") > 0) & (F.col("female_count") > 0))
        .withColumn("guest_count", F.col("male_count") + F.col("female_count"))
    )
    return (
        db["bills"]
        .filter(lists.length("bill_lines.amount") > 0)
        .select("guest_num", sum_array("bill_lines.amount").alias("billed"))
        .groupBy("guest_num")
        .agg(F.sum("billed").alias("billed"), F.count("billed").alias("bills"))
        .join(guests, "guest_num")
        .groupBy("nationality", "birth_date")
        .agg(
            age(as_of).alias("age"),
            F.try_divide(F.sum("billed").cast("double"), F.sum("bills")).alias(
                "avg_bill"
            ),
            total("billed").alias("total_billed"),
        )
        .join(gender_counts, "nationality")
    )


def monthly_payment_by_nationality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum and average payment by the payer's nationality and month.

    A payment is the sum of a bill's lines that share a timestamp, before discounts. Payments are pre-aggregated
    to one row per payer and month before the guest join, so agencies that pay many bills don't skew it.
    """
    db = Database.open(spark, source)
    return (
        db["bills"]
        .select(
            "bill_number",
            "guest_num",
            lists.explode_fields("bill_lines", "line_time", "amount"),
        )
        .groupBy("bill_number", "guest_num", "line_time")
        .agg(F.sum("amount").alias("payment"))
        .groupBy("guest_num", *year_and_month("line_time"))
        .agg(
            F.max("payment").alias("highest"),
            F.sum("payment").alias("paid"),
            F.count("payment").alias("payments"),
        )
        .join(db["guests"], "guest_num")
        .groupBy("nationality", "year", "month")
        .agg(
            F.max("highest").cast(TOTAL_TYPE).alias("max_payment"),
            F.try_divide(F.sum("paid").cast("double"), F.sum("payments")).alias(
                "avg_payment"
            ),
        )
    )


def nationality_payment_rollup(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = SUMMARY_FIRST_DAY.year,
    last_year: int = SUMMARY_LAST_DAY.year,
) -> DataFrame:
    """Average each nationality's monthly maximum and average payments, weighting all months equally."""
    return (
        monthly_payment_by_nationality(spark, source)
        .filter(F.col("year").between(first_year, last_year))
        .groupBy("nationality")
        .agg(
            F.count("max_payment").cast("int").alias("month_count"),
            mean("max_payment").alias("avg_monthly_max"),
            F.avg("avg_payment").alias("avg_monthly_avg"),
        )
    )


def rental_bill_payments(
    spark: SparkSession,
    source: Source,
    *,
    rental: int | None = None,
    guest: int | None = None,
) -> DataFrame:
    """Return each bill's total charges and discounts alongside its transaction amount.

    The `_weighted` columns count every line once per guest of the rental (only once when filtering by
    `guest`), to match the totals on the chain's legacy statements.
    """
    db = Database.open(spark, source)
    rentals = db["rentals"].filter(equals("rental_number", rental))
    if guest is None:
        rentals = rentals.select("rental_number", F.size(party()).alias("guests"))
    else:
        rentals = rentals.filter(F.array_contains(party(), guest)).select(
            "rental_number", F.lit(1).alias("guests")
        )

    def weight_by_guest_count(amount: Column) -> Column:
        return (amount * F.col("guests")).cast(TOTAL_TYPE)

    transactions = db["money_transactions"].select(
        "transaction_number", F.col("amount").alias("transacted")
    )
    return (
        db["bills"]
        .withColumns(
            {
                "lines": lists.length("bill_lines.amount"),
                "billed": sum_array("bill_lines.amount"),
                "discounted": sum_array("bill_lines.discount"),
            }
        )
        .filter(F.col("lines") > 0)
        .join(rentals, "rental_number")
        .transform(_with_payment, transactions)
        .select(
            "bill_number",
            "rental_number",
            "description",
            "created_time",
            "billed",
            "discounted",
            "transacted",
            weight_by_guest_count(F.col("billed")).alias("billed_weighted"),
            weight_by_guest_count(F.col("discounted")).alias("discounted_weighted"),
            weight_by_guest_count(F.col("transacted") * F.col("lines")).alias(
                "transacted_weighted"
            ),
        )
    )


def bill_totals(
    spark: SparkSession, source: Source, *, bill: int | None = None
) -> DataFrame:
    """Return each bill's line count, last line number (1 if it has no lines) and total net of discounts."""
    net_total = F.zeroifnull(sum_array("bill_lines.amount")) - F.zeroifnull(
        sum_array("bill_lines.discount")
    )
    return (
        Database.open(spark, source)["bills"]
        .filter(equals("bill_number", bill))
        .select(
            "bill_number",
            lists.length("bill_lines.amount").alias("line_count"),
            F.coalesce(max_line_number(), F.lit(1)).alias("last_line"),
            net_total.cast(TOTAL_TYPE).alias("net_total"),
        )
    )


def payment_by_charge_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, total amount and average amount of bill lines by charge type.

    Lines referenced by a room service are service charges; all others are classified by item name.
    """
    db = Database.open(spark, source)
    line_key = ["bill_number", "line_number"]
    item_name = F.col("item_name")
    type_from_name = (
        F.when(item_name == tariffs.RENT_ITEM, "rent")
        .when(item_name.startswith(tariffs.UTILITY_ITEM), "utility")
        .when(item_name.startswith(tariffs.DAMAGE_ITEM), "damage")
        .otherwise("other")
    )
    service_lines = (
        db["room_services"]
        .select(*line_key)
        .dropna()
        .distinct()
        .withColumn("served_type", F.lit("service"))
    )
    return (
        db["bills"]
        .select(
            "bill_number",
            lists.explode_fields("bill_lines", "line_number", "item_name", "amount"),
        )
        .select(*line_key, "amount", type_from_name.alias("named_type"))
        .join(service_lines, line_key, "left")
        .groupBy(F.coalesce("served_type", "named_type").alias("charge_type"))
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("total_amount"),
            mean("amount").alias("avg_amount"),
        )
    )


def monthly_income_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank months by total guest payments. The unpartitioned window sorts only one row per month."""
    return (
        get_transactions(Database.open(spark, source), "bill")
        .filter(F.col("amount").isNotNull() & F.col("transaction_time").isNotNull())
        .groupBy(*year_and_month("transaction_time"))
        .agg(
            F.count("*").alias("payment_count"),
            total("amount").alias("income"),
            mean("amount").alias("avg_payment"),
        )
        .withColumn("income_rank", F.rank().over(Window.orderBy(F.desc("income"))))
    )


def season_balance(
    spark: SparkSession,
    source: Source,
    *,
    high_months: Sequence[int] = HIGH_SEASON_MONTHS,
) -> DataFrame:
    """Return income minus wages and purchases for the high and low season of each calendar year."""
    column_by_kind = {"bill": "income", "wage": "wages", "purchase": "purchases"}
    season = F.when(
        F.month("transaction_time").isin(list(high_months)), "high"
    ).otherwise("low")
    agg_exprs = [
        F.zeroifnull(total(F.when(F.col("kind") == kind, F.col("amount")))).alias(
            column
        )
        for kind, column in column_by_kind.items()
    ]
    return (
        Database.open(spark, source)["money_transactions"]
        .filter(
            F.col("kind").isin(*column_by_kind) & F.col("transaction_time").isNotNull()
        )
        .groupBy(F.year("transaction_time").alias("year"), season.alias("season"))
        .agg(*agg_exprs)
        .withColumn(
            "balance",
            (F.col("income") - F.col("wages") - F.col("purchases")).cast(TOTAL_TYPE),
        )
    )


def receivables_aging(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the outstanding balance per branch and guest at `as_of`, bucketed by bill age.

    A bill's charge is the sum of its non-void lines, net of discounts. A payment shared by several bills is allocated
    to the oldest first. Bills, lines and payments dated after `as_of` are excluded.
    """
    db = Database.open(spark, source)

    def is_within_cutoff(timestamp: Column) -> Column:
        return timestamp.isNull() | (timestamp <= timestamp_literal(as_of))

    def is_billable(line: Column) -> Column:
        return is_within_cutoff(line.line_time) & ~line.status.eqNullSafe(tariffs.VOID)

    line_fields = (
        F.col(f"bill_lines.{name}").alias(name)
        for name in ("amount", "discount", "status", "line_time")
    )
    billable_lines = F.filter(F.arrays_zip(*line_fields), is_billable)
    charge = sum_array(
        F.transform(
            billable_lines,
            lambda line: F.zeroifnull(line.amount) - F.zeroifnull(line.discount),
        )
    )
    bills = (
        db["bills"]
        .filter(is_within_cutoff(F.col("created_time")))
        .withColumn("charge", F.zeroifnull(charge).cast(SUBTOTAL_TYPE))
        .withColumn(
            "alone", F.when(F.isnull("transaction_number"), F.col("bill_number"))
        )
        .select(
            "bill_number",
            "rental_number",
            "guest_num",
            "created_time",
            "transaction_number",
            "alone",
            "charge",
        )
    )
    ordering = order_by_time("created_time", "bill_number")
    bills_with_prior_charges = running(
        bills,
        ["transaction_number", "alone"],
        ordering,
        {"charged_before": (F.sum, F.col("charge"))},
    )
    transactions = (
        db["money_transactions"]
        .filter(is_within_cutoff(F.col("transaction_time")))
        .select("transaction_number", "amount")
    )
    cumulative_balance = (
        F.zeroifnull("charged_before").cast(SUBTOTAL_TYPE)
        + F.col("charge")
        - F.zeroifnull("amount")
    )
    age_days = F.datediff(timestamp_literal(as_of), "created_time")
    owed_by_bucket = {
        name: F.when(age_days.between(*bounds), F.col("owed")).otherwise(0)
        for name, bounds in AGE_BANDS.items()
    }
    return (
        _with_payment(bills_with_prior_charges, transactions)
        .withColumn("owed", F.least(cumulative_balance, "charge"))
        .filter(F.col("owed") > 0)
        .join(
            db["rentals"].select("rental_number", "branch_number"),
            "rental_number",
            "left",
        )
        .groupBy("branch_number", "guest_num")
        .agg(
            F.count("*").alias("open_bills"),
            total("owed").alias("open_total"),
            *(total(owed).alias(name) for name, owed in owed_by_bucket.items()),
        )
    )
