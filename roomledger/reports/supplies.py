"""Stock, usage and purchase reports. Inventory entries, the largest table, are aggregated before the catalog join."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF, SUMMARY_FIRST_DAY, SUMMARY_LAST_DAY
from roomledger.functions import lists
from roomledger.functions.filters import is_in, equals
from roomledger.functions.money import TOTAL_TYPE, sum_array, total
from roomledger.functions.times import (
    timestamp_literal,
    sunday_on_or_before,
    week_number,
)
from roomledger.operators.frames import (
    build_lookup_table,
    salted_null_join_condition,
    top_n_per_group,
)
from roomledger.sources import views
from roomledger.sources.database import Database, Source
from roomledger.sources.views import PURCHASED, RETURNED, WITHDRAWN, sum_quantity


def supply_summary(
    spark: SparkSession, source: Source, *, branch: int | None = None
) -> DataFrame:
    """Summarize stock movements by branch and supply, with the chain-wide quantity on hand.

    Entries are matched on `supply_number` only. A supply is included only if it has purchase, return and
    withdrawal entries.
    """
    db = Database.open(spark, source)
    supplies = views.get_supplies(db)
    entry_count = F.col("entry_count")
    # The chain and branch totals both derive from this aggregate, so Spark reuses its shuffle.
    entry_totals = (
        db["inventory_entries"]
        .groupBy("branch_number", "supply_number", "entry_type")
        .agg(F.count("*").alias("entry_count"), F.sum("quantity").alias("quantity"))
    )
    type_flags = [
        F.bool_or((F.col("entry_type") == entry_type) & (entry_count > 0))
        for entry_type in (PURCHASED, RETURNED, WITHDRAWN)
    ]
    on_hand = sum_quantity(PURCHASED) + sum_quantity(RETURNED) - sum_quantity(WITHDRAWN)
    chain_totals = (
        entry_totals.groupBy("supply_number")
        .agg(
            on_hand.alias("chain_on_hand"), F.least(*type_flags).alias("has_all_types")
        )
        .filter("has_all_types")
        .join(supplies, "supply_number")
    )
    branch_totals = (
        entry_totals.filter(equals("branch_number", branch))
        .groupBy("branch_number", "supply_number")
        .agg(
            F.sum(entry_count).alias("entry_count"),
            F.sum("quantity").alias("quantity_moved"),
        )
    )
    # A plain equality would push a not-null filter down to only one of the two scans, preventing shuffle reuse.
    join_condition = F.col("branch_number").eqNullSafe(F.col("stored_branch"))
    catalog_columns = [
        "supply_name",
        "supply_type",
        "unit_price",
        "category",
        "return_minutes",
    ]
    return (
        branch_totals.join(chain_totals, "supply_number")
        .join(
            db["branches"].select(F.col("branch_number").alias("stored_branch")),
            join_condition,
        )
        .select(*branch_totals.columns, "chain_on_hand", *catalog_columns)
    )


def _weekly_withdrawals(
    db: Database, branch: int | None, year: int | None, week: int | None
) -> DataFrame:
    return (
        db["inventory_entries"]
        .filter(F.col("entry_type") == WITHDRAWN)
        .withColumns({"year": F.year("entry_time"), "week": week_number("entry_time")})
        .filter(
            equals("branch_number", branch)
            & equals("year", year)
            & equals("week", week)
        )
    )


def weekly_supply_usage(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    year: int | None = None,
    week: int | None = None,
) -> DataFrame:
    """Sum withdrawals by branch, supply and business week. Entries are matched on `supply_number` only."""
    db = Database.open(spark, source)
    group_keys = ["branch_number", "supply_number", "year", "week"]
    return (
        _weekly_withdrawals(db, branch, year, week)
        .groupBy(*group_keys)
        .agg(
            F.sum("quantity").alias("quantity_used"),
            F.count_distinct("entry_time").alias("moment_count"),
        )
        .join(views.get_supplies(db), "supply_number")
        .select(*group_keys, "supply_name", "category", "quantity_used", "moment_count")
    )


def supply_usage_by_moment(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    year: int | None = None,
    week: int | None = None,
) -> DataFrame:
    """Return `weekly_supply_usage` at a finer grain: one row per branch, supply and withdrawal timestamp."""
    db = Database.open(spark, source)
    group_keys = ["branch_number", "supply_number", "year", "week", "entry_time"]
    return (
        _weekly_withdrawals(db, branch, year, week)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("quantity_used"))
        .join(views.get_supplies(db), "supply_number")
        .select(*group_keys, "supply_name", "category", "quantity_used")
    )


def returning_stock_on_hand(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    supply: int | None = None,
) -> DataFrame:
    """Compute stock on hand by branch and returnable supply. Returns count only if a purchase is on record."""
    purchased, returned, withdrawn = (
        sum_quantity(entry_type) for entry_type in (PURCHASED, RETURNED, WITHDRAWN)
    )
    return (
        Database.open(spark, source)["inventory_entries"]
        .filter(
            F.col("branch_number").isNotNull()
            & F.col("returning_supply_number").isNotNull()
        )
        .filter(
            equals("branch_number", branch) & equals("returning_supply_number", supply)
        )
        .groupBy("branch_number", "returning_supply_number")
        .agg(
            F.zeroifnull(purchased).alias("purchased"),
            F.zeroifnull(returned).alias("returned"),
            F.zeroifnull(withdrawn).alias("withdrawn"),
            (
                F.zeroifnull(purchased + F.zeroifnull(returned))
                - F.zeroifnull(withdrawn)
            ).alias("on_hand"),
        )
    )


def rental_supply_usage(
    spark: SparkSession, source: Source, *, rentals: Sequence[int] | None = None
) -> DataFrame:
    """Return the supplies withdrawn for each billed rental, with its billed total, deposit and guest count.

    The `_weighted` columns reproduce the chain's legacy statements, which counted the bill once per period,
    the quantity once per guest, and the guests once per distinct way that entries reference the supply.
    """
    db = Database.open(spark, source)
    usage_by_reference = views.get_stock_movements(
        db["inventory_entries"]
        .filter(F.col("entry_type") == WITHDRAWN)
        .join(
            db["room_services"].select("service_number", "rental_number"),
            "service_number",
        )
        .groupBy("rental_number", "supply_number", "returning_supply_number")
        .agg(F.sum("quantity").alias("quantity"))
    )
    bill_totals = (
        db["bills"]
        .select(
            "rental_number", "period_start", F.col("bill_lines.amount").alias("amounts")
        )
        .groupBy("rental_number")
        .agg(
            F.max("period_start").alias("last_period_start"),
            F.count("period_start").alias("periods"),
            F.sum(lists.length("amounts")).alias("lines"),
            total(sum_array("amounts")).alias("billed"),
        )
        .filter((F.col("periods") > 0) & (F.col("lines") > 0))
    )
    # Each rental has few rows here, so one shuffle by rental serves both this aggregation and the join below.
    usage = (
        usage_by_reference.repartition("rental_number")
        .groupBy("rental_number", "supply_number")
        .agg(F.sum("quantity").alias("quantity_used"), F.count("*").alias("namings"))
    )
    return (
        db["rentals"]
        .filter(is_in("rental_number", rentals))
        .select("rental_number", "deposit", F.size(views.party()).alias("guest_count"))
        .join(bill_totals, "rental_number")
        .join(usage, "rental_number")
        .select(
            "rental_number",
            "supply_number",
            "last_period_start",
            "deposit",
            "guest_count",
            "quantity_used",
            "billed",
            (F.col("billed") * F.col("periods"))
            .cast(TOTAL_TYPE)
            .alias("billed_weighted"),
            (F.col("quantity_used") * F.col("guest_count")).alias("quantity_weighted"),
            (F.col("guest_count") * F.col("namings")).alias("guests_weighted"),
        )
    )


def most_used_supplies(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return each branch's top supplies by quantity withdrawn."""
    db = Database.open(spark, source)
    usage = (
        views.get_withdrawals(db)
        .filter(F.col("branch_number").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("branch_number", "supply_number")
        .agg(F.sum("quantity").alias("quantity_used"))
        .join(views.get_supplies(db), "supply_number")
    )
    ranked = top_n_per_group(
        usage, ["branch_number"], [F.desc("quantity_used"), F.asc("supply_number")], top
    )
    return ranked.select(
        "branch_number",
        "ranking",
        "supply_number",
        "supply_name",
        "category",
        "quantity_used",
    )


def week_end_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the chain's Saturday closing stock by supply name, up to the week of the latest entry.

    The running total is computed over weekly aggregates, so its input is bounded by the catalog size and the number
    of weeks. Weeks without entries aren't generated; each closing stock is weighted by the number of weeks it lasts.
    """
    db = Database.open(spark, source)
    entries = db["inventory_entries"]
    period_end = entries.agg(F.max("entry_time").alias("latest")).select(
        F.date_add(sunday_on_or_before("latest"), 7)
    )
    # Rows with the same name and week are window peers: they share a running total, and all but one get 0 `weeks`.
    week_window = Window.partitionBy("supply_name").orderBy("week")
    valid_until = F.coalesce(F.lead("week").over(week_window), "horizon")
    weighted_stock_sum = F.sum(F.col("stock").cast("decimal(19,0)") * F.col("weeks"))
    return (
        views.get_stock_movements(entries)
        .groupBy("supply_number", sunday_on_or_before("entry_time").alias("week"))
        .agg(F.sum(views.stock_change()).alias("change"))
        .join(views.get_supplies(db), "supply_number")
        .withColumn("horizon", period_end.scalar())
        .select(
            "supply_name",
            "week",
            F.sum("change").over(week_window).alias("stock"),
            (F.datediff(valid_until, "week") / 7).cast("long").alias("weeks"),
        )
        .groupBy("supply_name")
        .agg(
            F.sum("weeks").alias("week_count"),
            (weighted_stock_sum.cast("double") / F.sum("weeks")).alias("avg_stock"),
            F.min("stock").alias("min_stock"),
            F.max_by("stock", "week").alias("last_stock"),
        )
    )


def open_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line items of open purchases at catalog prices. A purchase without lines gets one null line."""
    db = Database.open(spark, source)
    purchases = views.get_transactions(db, "purchase").filter(
        F.col("purchase_status") == "open"
    )
    staff = db["employees"].select(
        F.col("employee_num").alias("requestor"), "branch_number"
    )
    return (
        purchases.join(
            staff,
            salted_null_join_condition(
                purchases, "employee_num", staff.requestor, "transaction_number"
            ),
            "left",
        )
        .select(
            "transaction_number",
            "transaction_time",
            "branch_number",
            F.inline_outer("purchase_lines"),
        )
        .join(views.get_supplies(db), "supply_number", "left")
        .select(
            "transaction_number",
            "line_number",
            F.col("transaction_time").alias("ordered_at"),
            "branch_number",
            "supply_number",
            "supply_name",
            "quantity",
            (F.col("quantity").cast("long") * F.col("unit_price")).alias("line_cost"),
        )
    )


def purchase_item_summary(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = SUMMARY_FIRST_DAY,
    last_day: date = SUMMARY_LAST_DAY,
) -> DataFrame:
    """Summarize the supplies purchased during a period, with average quantity per purchase and total spend.

    `period_spend` uses an unpartitioned window, which is safe as the result has at most one row per catalog entry.
    """
    db = Database.open(spark, source)
    return (
        views.get_transactions(db, "purchase", first_day, last_day)
        .select(
            "transaction_number",
            lists.explode_fields("purchase_lines", "supply_number", "quantity"),
        )
        .filter(F.col("quantity").isNotNull())
        .groupBy("supply_number")
        .agg(
            F.count_distinct("transaction_number").alias("purchase_count"),
            F.sum("quantity").alias("total_quantity"),
        )
        .join(views.get_supplies(db), "supply_number")
        .select(
            "supply_number",
            "supply_name",
            "purchase_count",
            "total_quantity",
            (F.col("total_quantity") / F.col("purchase_count")).alias("avg_quantity"),
            (F.col("total_quantity") * F.col("unit_price")).alias("spend"),
        )
        .withColumn(
            "period_spend", F.zeroifnull(F.sum("spend").over(Window.partitionBy()))
        )
    )


def overdue_supply_returns(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find returnable supplies that a room service withdrew but didn't return on time, with the quantity still missing.

    All of a service's withdrawals of a supply form one loan, due the supply's `return_minutes` after the last one.
    Entries after `as_of` are ignored.
    """
    db = Database.open(spark, source)
    loan_key = ["service_number", "returning_supply_number"]
    entry_time = F.col("entry_time")
    entries = (
        db["inventory_entries"]
        .filter(entry_time <= timestamp_literal(as_of))
        .dropna(subset=loan_key)
    )
    is_withdrawn, is_returned = (
        F.col("entry_type") == entry_type for entry_type in (WITHDRAWN, RETURNED)
    )
    catalog = db["catalog_entries"].withColumnRenamed(
        "catalog_number", "returning_supply_number"
    )
    due_loans = (
        build_lookup_table(
            entries.filter(is_withdrawn), loan_key, F.max(entry_time).alias("taken_at")
        )
        .join(
            catalog.select("returning_supply_number", "return_minutes", "unit_price"),
            "returning_supply_number",
        )
        .withColumn(
            "due_time", F.col("taken_at") + F.make_dt_interval(mins="return_minutes")
        )
        .filter(F.col("due_time") < timestamp_literal(as_of))
    )
    conditions = {
        "withdrawn": is_withdrawn,
        "returned_on_time": is_returned & (entry_time <= F.col("due_time")),
        "returned_late": is_returned & (entry_time > F.col("due_time")),
    }
    missing = F.greatest(
        F.col("withdrawn") - F.col("returned_on_time") - F.col("returned_late"),
        F.lit(0),
    )
    return (
        entries.filter(is_withdrawn | is_returned)
        .join(due_loans, loan_key)
        .groupBy(*loan_key, "due_time", "unit_price")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col("quantity")))).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(F.col("withdrawn") > F.col("returned_on_time"))
        .join(
            db["room_services"].select("service_number", "cleaner_num"),
            "service_number",
            "left",
        )
        .withColumns(
            {"missing": missing, "missing_value": missing * F.col("unit_price")}
        )
        .select(
            *loan_key,
            "cleaner_num",
            "due_time",
            *conditions,
            "missing",
            "missing_value",
        )
    )
