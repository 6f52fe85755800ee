"""Guest profile, stay history and visitor reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF
from roomledger.functions import lists
from roomledger.functions.filters import is_in, equals, overlaps_window, in_time_window
from roomledger.functions.labels import full_name, room_code
from roomledger.functions.times import age, count_month_boundaries, shift_months
from roomledger.operators.frames import (
    build_list_chunks,
    concat_list_chunks,
    pad_missing_groups,
)
from roomledger.sources.database import Database, Source
from roomledger.sources.views import party, periods, rentals_during, explode_stays

RECENT_MONTHS = 6


def _latest_passport_and_visa() -> Column:
    """Return a struct of the latest-expiring passport and its latest visa. The visa is null if there is none."""

    def get_latest_visa_number(visas: Column) -> Column:
        visa_structs = F.transform(
            visas,
            lambda visa: F.struct(visa.arrival_date, visa.visa_number.alias("number")),
        )
        return F.array_max(visa_structs).number

    def to_sortable_struct(passport: Column) -> Column:
        return F.struct(
            passport.expiration_date,
            passport.passport_number.alias("passport"),
            get_latest_visa_number(passport.visas).alias("visa"),
        )

    return F.array_max(F.transform("passports", to_sortable_struct))


def guest_profile(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    last_branches: Sequence[int] | None = None,
    last_end_from: datetime | None = None,
    last_end_to: datetime | None = None,
) -> DataFrame:
    """Return each guest with their first, last and ongoing rental and their latest passport and visa.

    The last rental is the one with the latest billing period end. Only the first rental can be reported as
    ongoing, and the passport is null unless it has a visa.
    """
    db = Database.open(spark, source)
    period_stats = (
        periods(db)
        .groupBy("rental_number")
        .agg(
            F.max("period_end").alias("last_end"),
            F.count_if(
                overlaps_window("period_start", "period_end", as_of, as_of)
            ).alias("open_periods"),
        )
    )
    has_period = F.col("open_periods").isNotNull()
    rental_history = (
        explode_stays(db["rentals"].join(period_stats, "rental_number", "left"))
        .groupBy("guest_num")
        .agg(
            F.min(F.struct("rental_number", "branch_number", "open_periods")).alias(
                "first"
            ),
            F.max(
                F.when(
                    has_period, F.struct("last_end", "rental_number", "branch_number")
                )
            ).alias("last"),
        )
    )
    profile_cols = [full_name(), age(as_of).alias("age"), "nationality", "email"]
    return (
        db["guests"]
        .select("guest_num", *profile_cols, _latest_passport_and_visa().alias("papers"))
        .join(rental_history, "guest_num", "left")
        .withColumns(
            {
                "first_rental": F.col("first.rental_number"),
                "first_branch": F.col("first.branch_number"),
                "last_rental": F.col("last.rental_number"),
                "last_branch": F.col("last.branch_number"),
                "last_end": F.col("last.last_end"),
                "ongoing_rental": F.when(
                    F.col("first.open_periods") > 0, F.col("first.rental_number")
                ),
                "latest_passport": F.when(
                    F.col("papers.visa").isNotNull(), F.col("papers.passport")
                ),
                "latest_visa": F.col("papers.visa"),
            }
        )
        .drop("first", "last", "papers")
        .filter(
            is_in("last_branch", last_branches)
            & in_time_window("last_end", last_end_from, last_end_to)
        )
    )


def recent_guest_rentals(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime | None = None,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return guests whose last billing period ended in a time window, with their rentals that overlap it.

    The window defaults to the six months before `end`.
    """
    start = start or shift_months(end, -RECENT_MONTHS)
    db = Database.open(spark, source)
    last_period_ends = (
        periods(db).groupBy("rental_number").agg(F.max("period_end").alias("last_end"))
    )
    recent_rental = F.when(
        overlaps_window("start_time", "end_time", start, end), F.col("rental_number")
    )
    billed_stays = explode_stays(
        db["rentals"]
        .withColumn("recent", recent_rental)
        .join(last_period_ends, "rental_number")
    )
    return (
        build_list_chunks(
            billed_stays, "guest_num", "recent", F.max("last_end").alias("last_end")
        )
        .withColumn("last_end", F.max("last_end").over(Window.partitionBy("guest_num")))
        .filter(in_time_window("last_end", start, end) & (F.col("number_count") > 0))
        .groupBy(
            "guest_num", F.datediff(F.lit(end.date()), "last_end").alias("days_since")
        )
        .agg(
            concat_list_chunks().alias("recent_rentals"),
            F.sum("number_count").alias("recent_count"),
        )
        .join(db["guests"], "guest_num", "left_semi")
    )


def multi_branch_guests(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime | None = None,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return guests who stayed at more than one branch during a time window (six months by default)."""
    start = start or shift_months(end, -RECENT_MONTHS)
    db = Database.open(spark, source)
    recent_stays = explode_stays(rentals_during(db, start, end))
    return (
        build_list_chunks(
            recent_stays, "guest_num", "branch_number", F.count("*").alias("rentals")
        )
        .groupBy("guest_num")
        .agg(
            F.sum("number_count").alias("branch_count"),
            F.sum("rentals").alias("rental_count"),
            concat_list_chunks().alias("branch_list"),
        )
        .filter(F.col("branch_count") > 1)
        .join(db["guests"], "guest_num")
        .select("guest_num", full_name(), "branch_count", "rental_count", "branch_list")
        .orderBy(F.desc("branch_count"), "guest_num")
    )


def rental_guest_list(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    rental: int | None = None,
) -> DataFrame:
    """Return the guests of each rental, with their age and phone numbers."""
    db = Database.open(spark, source)
    guests = db["guests"].select(
        "guest_num",
        full_name(),
        age(as_of).alias("age"),
        "profession",
        "nationality",
        "email",
        lists.join_sorted("phones").alias("phones"),
    )
    rentals = db["rentals"].filter(equals("rental_number", rental))
    return (
        explode_stays(rentals)
        .join(guests, "guest_num")
        .select("rental_number", *guests.columns)
    )


def guest_rental_history(
    spark: SparkSession, source: Source, *, guest: int | None = None
) -> DataFrame:
    """Return each guest's rentals across all branches, with duration measured in month boundaries crossed."""
    db = Database.open(spark, source)
    return (
        explode_stays(db["rentals"])
        .filter(equals("guest_num", guest))
        .join(db["guests"], "guest_num", "left_semi")
        .select(
            "guest_num",
            "rental_number",
            "rental_type",
            "deposit",
            "start_time",
            "end_time",
            count_month_boundaries("start_time", "end_time").alias("duration_months"),
            room_code(),
        )
    )


def branch_guests(
    spark: SparkSession, source: Source, *, branch: int | None = None
) -> DataFrame:
    """Return the guests of each branch, with their rental count and first and last arrival times."""
    db = Database.open(spark, source)
    return (
        explode_stays(db["rentals"].filter(equals("branch_number", branch)))
        .groupBy("branch_number", "guest_num")
        .agg(
            F.count("*").alias("rental_count"),
            F.min("start_time").alias("first_arrival"),
            F.max("start_time").alias("last_arrival"),
        )
        .join(db["guests"], "guest_num")
        .select(
            "branch_number",
            "guest_num",
            full_name(),
            "rental_count",
            "first_arrival",
            "last_arrival",
        )
    )


def _rental_counts(db: Database) -> DataFrame:
    return (
        explode_stays(db["rentals"])
        .groupBy("guest_num")
        .agg(F.count("*").alias("rental_count"))
    )


def unique_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per guest with at least one stay."""
    db = Database.open(spark, source)
    return (
        db["guests"]
        .select("guest_num", full_name(), "nationality")
        .join(_rental_counts(db), "guest_num")
    )


def visitors_by_nationality(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the guest count, average guest age and number of `unique_visitors` per nationality."""
    db = Database.open(spark, source)
    return (
        db["guests"]
        .join(_rental_counts(db), "guest_num", "left")
        .groupBy("nationality")
        .agg(
            F.count("*").alias("guest_count"),
            F.count("rental_count").alias("visitor_count"),
            F.avg(age(as_of)).alias("average_age"),
        )
    )


def unique_visitor_estimate(
    spark: SparkSession, source: Source, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct guests per branch and year. A null branch or year marks a rollup over that dimension.

    One HyperLogLog sketch is built per branch and year, and the rollups merge those sketches to avoid
    rescanning the rentals. The default sketch size has a standard error of about 0.8%.
    """
    group_cols = ["branch_number", "year"]
    sketches = (
        Database.open(spark, source)["rentals"]
        .select(
            "*",
            F.year("start_time").alias("year"),
            F.posexplode(party()).alias("seat", "guest"),
        )
        .groupBy(group_cols)
        .agg(
            F.count_if(F.col("seat") == 0).alias("rental_count"),
            F.hll_sketch_agg("guest", sketch_bits).alias("sketch"),
        )
    )
    for column in group_cols:
        sketches = sketches.withColumn(column, F.explode(F.array(column, F.lit(None))))
    return (
        pad_missing_groups(sketches, "rental_count", [0])
        .groupBy(group_cols)
        .agg(
            F.sum("rental_count").alias("rental_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def visa_stay_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average days between arrival and departure across all visas of each branch's guests."""
    db = Database.open(spark, source)
    visas = F.flatten(F.array_compact("passports.visas"))
    stay_days = F.array_compact(
        F.transform(
            visas, lambda visa: F.datediff(visa.departure_date, visa.arrival_date)
        )
    )
    guest_visa_totals = (
        db["guests"]
        .select("guest_num", stay_days.alias("days"))
        .select(
            "guest_num",
            lists.length("days").alias("visas"),
            F.aggregate("days", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
                "days"
            ),
        )
        .filter(F.col("visas") > 0)
    )
    return (
        explode_stays(db["rentals"])
        .select("branch_number", "guest_num")
        .distinct()
        .join(guest_visa_totals, "guest_num")
        .groupBy("branch_number")
        .agg(
            F.count("*").alias("guest_count"),
            F.sum("visas").alias("visa_count"),
            (F.sum("days") / F.sum("visas")).alias("avg_stay_days"),
        )
    )
