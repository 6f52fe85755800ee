"""Rental, billing period and reservation reports."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.defaults import AS_OF, EXPIRY_WINDOW_START
from roomledger.functions import lists
from roomledger.functions.filters import equals, overlaps_window, in_time_window
from roomledger.functions.labels import full_name, room_code
from roomledger.functions.money import MONEY_TYPE
from roomledger.functions.times import (
    make_duration,
    count_hour_boundaries,
    timestamp_literal,
    year_and_month,
)
from roomledger.sources.database import Database, Source
from roomledger.sources.views import (
    ROOM_KEY,
    max_line_number,
    party,
    periods,
    rentals_during,
    explode_stays,
)


def expiring_rentals(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = EXPIRY_WINDOW_START,
    end: datetime | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Return rental periods that expire within a time window (three days by default), with the guest to contact.

    `remaining_hours` is the number of hour boundaries between the end of the period and the end of the window.
    """
    end = end or start + timedelta(days=3)
    db = Database.open(spark, source)
    return (
        db.around("bills", "period_end", start, end)
        .filter(
            F.col("period_start").isNotNull() & in_time_window("period_end", start, end)
        )
        .select("rental_number", "period_end")
        .distinct()
        .join(db["rentals"].filter(equals("branch_number", branch)), "rental_number")
        .join(db["guests"], "guest_num")
        .select(
            "rental_number",
            "period_end",
            room_code(),
            F.col("end_time").alias("expected_end"),
            count_hour_boundaries("period_end", timestamp_literal(end)).alias(
                "remaining_hours"
            ),
            "guest_num",
            full_name(),
        )
    )


def rental_open_bill(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    rental: int | None = None,
) -> DataFrame:
    """Return each rental's open bill at `as_of` and that bill's last line number (1 if it has no lines).

    If several periods contain `as_of`, the earliest-starting one is used, with ties broken by the lowest bill number.
    """
    last_line = F.coalesce(max_line_number(), F.lit(1)).alias("last_line")
    return (
        Database.open(spark, source)
        .around("bills", "period_end", as_of)
        .filter(
            overlaps_window("period_start", "period_end", as_of, as_of)
            & equals("rental_number", rental)
        )
        .groupBy("rental_number")
        .agg(F.min(F.struct("period_start", "bill_number", last_line)).alias("bill"))
        .select("rental_number", "bill.bill_number", "bill.last_line")
    )


def open_bills_at_time(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    guest: int | None = None,
) -> DataFrame:
    """Return the rental, open bill and last line number for each guest staying on the `as_of` date."""
    db = Database.open(spark, source)
    day_bounds = datetime.combine(as_of, time.min), datetime.combine(as_of, time.max)
    return (
        explode_stays(rentals_during(db, *day_bounds))
        .filter(equals("guest_num", guest))
        .join(rental_open_bill(spark, db, as_of=as_of), "rental_number", "left")
        .select("guest_num", "rental_number", "bill_number", "last_line")
    )


def rent_schedule(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate the 30-day periods that have started since each monthly rental's latest billed period.

    Each uses the latest period's fee, falling back to the standard monthly fee. Earlier gaps are not backfilled.
    """
    db = Database.open(spark, source)
    latest_periods = (
        periods(db)
        .filter(F.col("period_end").isNotNull())
        .groupBy("rental_number")
        .agg(F.max(F.struct("period_end", "bill_number", "period_fee")).alias("latest"))
    )
    billed_until = F.coalesce("latest.period_end", "start_time")
    cutoff = F.least(timestamp_literal(as_of), "end_time")
    period_offsets = F.sequence(
        F.lit(0),
        F.floor(F.datediff(cutoff, billed_until) / tariffs.PERIOD_DAYS).cast("int"),
    )
    start = F.col("period_start")
    return (
        db["rentals"]
        .filter(F.col("rental_type") == tariffs.MONTHLY)
        .join(latest_periods, "rental_number", "left")
        .filter(billed_until <= cutoff)
        .withColumn("step", F.explode(period_offsets))
        .withColumn(
            "period_start",
            billed_until + make_duration(days=tariffs.PERIOD_DAYS) * F.col("step"),
        )
        .filter(
            (start <= timestamp_literal(as_of))
            & (F.col("end_time").isNull() | (start < F.col("end_time")))
        )
        .select(
            "rental_number",
            "period_start",
            (start + make_duration(days=tariffs.PERIOD_DAYS)).alias("period_end"),
            F.coalesce("latest.period_fee", F.lit(tariffs.MONTHLY_FEE))
            .cast(MONEY_TYPE)
            .alias("fee"),
        )
    )


def monthly_rental_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count rental starts and ends per month. Null end times are counted under a null month."""
    events = F.posexplode(F.array("start_time", "end_time")).alias(
        "is_end", "event_time"
    )
    return (
        Database.open(spark, source)["rentals"]
        .select(events)
        .groupBy(*year_and_month("event_time"))
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
        .withColumn("difference", F.col("started") - F.col("ended"))
    )


def branch_rental_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return rental and guest counts, average stay length and average party size per branch.

    Rentals with no matching room are excluded. Averages are weighted by guest count, so a rental with two guests
    counts twice, and are truncated to integers.
    """

    def truncated_avg(value: Column) -> Column:
        return F.avg(value).cast("int")

    db = Database.open(spark, source)
    return (
        db["rentals"]
        .join(db.children("rooms"), ROOM_KEY, "left_semi")
        .select("*", F.posexplode(party()).alias("seat", "guest"))
        .groupBy("branch_number")
        .agg(
            F.count_if(F.col("seat") == 0).alias("rental_count"),
            F.count("*").alias("guest_count"),
            F.count_distinct("guest").alias("unique_guests"),
            truncated_avg(F.datediff("end_time", "start_time")).alias("avg_stay_days"),
            truncated_avg(F.size(party())).alias("avg_party_size"),
        )
    )


def reservation_details(
    spark: SparkSession, source: Source, *, reservation: int | None = None
) -> DataFrame:
    """Return one row per reserved room, with the reservation details and the name it was booked under."""
    return (
        Database.open(spark, source)["reservations"]
        .filter(equals("reservation_number", reservation))
        .select(
            "reservation_number",
            F.explode("room_numbers").alias("room_number"),
            "branch_number",
            "created_time",
            "check_in",
            "check_out",
            "proposed_deposit",
            "proposed_price",
            full_name(),
            "contact",
            "guest_num",
            "manager_num",
        )
    )


def busiest_reservation_months(spark: SparkSession, source: Source) -> DataFrame:
    """Rank check-in months by reservation count. The unpartitioned window sorts only one row per month."""
    return (
        Database.open(spark, source)["reservations"]
        .filter(F.col("check_in").isNotNull())
        .groupBy(*year_and_month("check_in"))
        .agg(
            F.count("*").alias("reservation_count"),
            F.sum(lists.length("room_numbers")).alias("room_count"),
        )
        .withColumn(
            "month_rank", F.rank().over(Window.orderBy(F.desc("reservation_count")))
        )
    )
