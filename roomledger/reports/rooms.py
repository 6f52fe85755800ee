"""Room occupancy, vacancy and double-booking reports."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF, VACANCY_WINDOW_START
from roomledger.functions import lists
from roomledger.functions.filters import dates_overlap_window, equals
from roomledger.functions.labels import room_code
from roomledger.functions.times import as_date, start_of_day, shift_months
from roomledger.operators.frames import build_lookup_table, rank_by_count, union_by_name
from roomledger.operators.intervals import find_overlapping_pairs
from roomledger.sources.database import Database, Source
from roomledger.sources.views import ROOM_KEY, rentals_during


def _unavailable_rooms(db: Database, start: datetime, end: datetime) -> DataFrame:
    """Return one row per room booked at any point in the window; `rented` and `reserved` are true or null."""
    rented = rentals_during(db, start, end).select(
        *ROOM_KEY, F.lit(True).alias("rented")
    )
    reserved = (
        db["reservations"]
        .filter(dates_overlap_window("check_in", "check_out", start, end))
        .select(
            "branch_number",
            F.explode("room_numbers").alias("room_number"),
            F.lit(True).alias("reserved"),
        )
    )
    return (
        union_by_name([rented, reserved])
        .groupBy(*ROOM_KEY)
        .agg(F.max("rented").alias("rented"), F.max("reserved").alias("reserved"))
    )


def room_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    branch: int | None = None,
    province: str | None = None,
    occupancy: str | None = None,
    reservation: str | None = None,
) -> DataFrame:
    """Return the occupancy and reservation status of each room at `as_of`.

    Reservation dates are treated as midnight timestamps, so a reservation expires at the start of its check-out day.
    To list available rooms, pass `occupancy="Free"` and `reservation="Not Reserved"`.
    """
    db = Database.open(spark, source)
    return (
        db.children("rooms", "branch_name", "province", "district")
        .filter(equals("branch_number", branch) & equals("province", province))
        .join(_unavailable_rooms(db, as_of, as_of), ROOM_KEY, "left")
        .select(
            *ROOM_KEY,
            room_code(),
            "branch_name",
            "province",
            "district",
            "room_floor",
            "room_size",
            F.when(F.col("rented"), "Occupied").otherwise("Free").alias("occupancy"),
            F.when(F.col("reserved"), "Reserved")
            .otherwise("Not Reserved")
            .alias("reservation"),
        )
        .filter(equals("occupancy", occupancy) & equals("reservation", reservation))
    )


def occupied_rooms_by_size(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count total, occupied and reserved rooms at `as_of`, by branch and room size."""
    return (
        room_status(spark, source, as_of=as_of)
        .groupBy("branch_number", "room_size")
        .agg(
            F.count("*").alias("room_count"),
            F.count_if(F.col("occupancy") == "Occupied").alias("occupied_count"),
            F.count_if(F.col("reservation") == "Reserved").alias("reserved_count"),
        )
    )


def _vacant_rooms(db: Database, start: datetime, end: datetime | None) -> DataFrame:
    return db.children("rooms").join(
        _unavailable_rooms(db, start, end or shift_months(start, 3)),
        ROOM_KEY,
        "left_anti",
    )


def free_rooms(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = VACANCY_WINDOW_START,
    end: datetime | None = None,
) -> DataFrame:
    """Return rooms with no rental or reservation overlapping the window, which defaults to three months."""
    return (
        _vacant_rooms(Database.open(spark, source), start, end)
        .select(*ROOM_KEY, room_code(), "room_floor", "room_size")
        .orderBy(F.desc("room_code"), "branch_number")
    )


def branch_free_room_ranking(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = VACANCY_WINDOW_START,
    end: datetime | None = None,
) -> DataFrame:
    """Rank branches by the number of rooms free for the whole window, to help redirect guests."""
    db = Database.open(spark, source)
    free_counts = build_lookup_table(
        _vacant_rooms(db, start, end),
        ["branch_number"],
        F.count("*").alias("free_count"),
    )
    branches = (
        db["branches"]
        .select(
            "branch_number",
            "branch_name",
            lists.length("rooms.room_number").cast("long").alias("room_count"),
        )
        .join(free_counts, "branch_number", "left")
        .withColumn("free_count", F.zeroifnull("free_count"))
    )
    return rank_by_count(branches, "free_count", "free_rank").select(
        *branches.columns, "free_rank"
    )


def daily_occupancy(
    spark: SparkSession, source: Source, *, year: int = AS_OF.year
) -> DataFrame:
    """Count the rooms occupied at 00:00 on each day of a year, by branch and room size.

    Each rental is encoded as one bitmask of days per month. A bitwise OR of a room's masks deduplicates
    overlapping rentals, and rows are exploded to daily grain only after the last shuffle.
    """
    db = Database.open(spark, source)
    group_keys = ["branch_number", "room_size"]
    rooms = db.children("rooms").select(*ROOM_KEY, "room_size")
    days = range(1, 32)

    occupied = rooms.join(_occupancy_bitmasks(db, year), ROOM_KEY).select(
        *group_keys, "month", "days"
    )
    capacity = (
        rooms.groupBy(*group_keys)
        .agg(F.count("*").alias("rooms"))
        .select(
            "*",
            F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
            F.lit(0).alias("days"),
        )
    )
    monthly_occupancy = (
        union_by_name([occupied, capacity])
        .groupBy(*group_keys, "month")
        .agg(
            F.sum("rooms").alias("room_count"),
            F.array(*(F.sum(F.bit_get("days", F.lit(day))) for day in days)).alias(
                "counts"
            ),
        )
    )
    first_day = F.make_date(F.lit(year), "month", F.lit(1))
    daily_counts = F.slice("counts", 1, F.day(F.last_day(first_day)))
    return monthly_occupancy.select(
        "*", F.posexplode(daily_counts).alias("offset", "occupied_count")
    ).select(
        *group_keys,
        F.date_add(first_day, "offset").alias("stay_date"),
        "room_count",
        "occupied_count",
        (F.col("occupied_count") / F.col("room_count")).alias("occupancy_rate"),
    )


def _occupancy_bitmasks(db: Database, year: int) -> DataFrame:
    """Return a `days` bitmask per room and month, with bit d set if the room is rented at 00:00 on day d."""

    def day_bit(day: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), day)

    first_midnight = F.date_add(
        as_date("start_time"),
        (F.col("start_time") > start_of_day("start_time")).cast("int"),
    )
    first_day_in_month = F.when(
        F.month("first") == F.col("month"), F.day("first")
    ).otherwise(1)
    last_day_in_month = F.when(
        F.month("last") == F.col("month"), F.day("last")
    ).otherwise(31)
    return (
        rentals_during(db, datetime(year, 1, 1), datetime(year, 12, 31))
        .select(
            *ROOM_KEY,
            F.greatest(first_midnight, F.lit(date(year, 1, 1))).alias("first"),
            F.least(as_date("end_time"), F.lit(date(year, 12, 31))).alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence(F.month("first"), F.month("last"))))
        .groupBy(*ROOM_KEY, "month")
        .agg(
            F.bit_or(
                day_bit(last_day_in_month + 1) - day_bit(first_day_in_month)
            ).alias("days")
        )
    )


def room_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping rentals for the same room. The front desk doesn't check for overlaps."""
    rentals = Database.open(spark, source)["rentals"]
    intervals = rentals.select(
        *ROOM_KEY,
        "rental_number",
        F.col("start_time").alias("low"),
        F.col("end_time").alias("high"),
    )
    return find_overlapping_pairs(intervals, ROOM_KEY, "rental_number").select(
        F.least("earlier.rental_number", "later.rental_number").alias("rental_a"),
        F.greatest("earlier.rental_number", "later.rental_number").alias("rental_b"),
        *ROOM_KEY,
        F.col("later.low").alias("overlap_start"),
        F.least("earlier.high", "later.high").alias("overlap_end"),
    )
