"""Room availability reports: gaps between bookings, and batch lookups of free rooms and alternative dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.filters import equals
from roomledger.functions.times import as_date, start_of_day
from roomledger.operators.frames import union_by_name
from roomledger.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    aggregate_enclosing_intervals,
    gaps,
    find_nearest_fits,
)
from roomledger.operators.salting import Salting
from roomledger.sources.database import Database, Source
from roomledger.sources.views import ROOM_KEY

DEFAULT_STAY_MONTHS = 3
FIRST_OFFERED, LAST_OFFERED = (
    (day - date(1970, 1, 1)).days for day in (date.min, date.max)
)

# Rooms are counted at chain, branch and room scope. Keys that don't apply to a scope are set to 0.
CHAIN, BRANCH, ONE_ROOM = range(3)
SCOPE_KEYS = ["scope", "scope_branch", "scope_room"]


def _bookings(db: Database) -> DataFrame:
    """Return a `low` to `high` interval for each room of each rental and reservation. Dates are treated as 00:00."""
    rented = db["rentals"].select(*ROOM_KEY, "start_time", "end_time")
    stay_bounds = start_of_day("check_in"), start_of_day("check_out")
    reserved = db["reservations"].select(
        "branch_number", F.explode("room_numbers"), *stay_bounds
    )
    return rented.union(reserved).toDF(*ROOM_KEY, "low", "high").dropna()


def room_free_gaps(
    spark: SparkSession, source: Source, *, branch: int | None = None
) -> DataFrame:
    """Return each room's intervals without a rental or reservation, numbered chronologically.

    Gap bounds are exclusive. `free_after` is null for a room's first gap and `free_before` is null for its last.
    Adjacent bookings leave no gap. Bookings that have a null end, or that end before they start, are
    ignored.
    """
    db = Database.open(spark, source)
    branch_filter = equals("branch_number", branch)
    free_gaps = gaps(
        _bookings(db).filter(branch_filter),
        db.children("rooms").filter(branch_filter),
        ROOM_KEY,
    )
    return free_gaps.toDF(*ROOM_KEY, "gap_number", "free_after", "free_before")


def _free_day_intervals(db: Database) -> DataFrame:
    """Return each room's free day intervals, from `low` to `high`, weighted by `count`.

    Summing `count` over a room's intervals that enclose a window gives 1 if the room is free and 0 otherwise.

    A booking blocks windows that end on or after its first midnight and start on or before its last. If it spans no
    midnight or is reversed, the intervals on both sides of it can enclose the same window, so their overlap counts -1.
    Bookings are pre-aggregated to one row per room and day, which bounds the per-task sort even for the busiest room.
    """
    rooms = db.children("rooms").select(*ROOM_KEY)
    first_day = F.unix_date(as_date("low")).cast("long") + (
        F.col("low") > start_of_day("low")
    ).cast("int")
    bookings = _bookings(db).select(
        *ROOM_KEY,
        first_day.alias("first"),
        F.unix_date(as_date("high")).cast("long").alias("last"),
    )
    with_sentinels = union_by_name(
        [bookings, rooms.withColumn("first", F.lit(LAST_DAY + 1))]
    )
    daily_bookings = with_sentinels.groupBy(*ROOM_KEY, "first").agg(
        F.max("last").alias("last")
    )

    room_window = Window.partitionBy(*ROOM_KEY).orderBy("first")
    room_exists = F.max("first").over(Window.partitionBy(*ROOM_KEY)) > LAST_DAY
    gap_start = F.coalesce(
        F.max("last").over(room_window.rowsBetween(Window.unboundedPreceding, -1)) + 1,
        F.lit(FIRST_DAY),
    )
    free_start = F.col("opens")
    overlap_start = F.when(
        F.col("last").isNotNull(), F.greatest("opens", F.col("last") + 1)
    )
    intervals = (
        F.struct(low.alias("low"), F.lit(weight).alias("count"))
        for low, weight in ((free_start, 1), (overlap_start, -1))
    )
    return (
        daily_bookings.withColumns({"opens": gap_start, "is_stored": room_exists})
        .filter("is_stored")
        .select(
            *ROOM_KEY, (F.col("first") - 1).alias("high"), F.inline(F.array(*intervals))
        )
    )


def _explode_scopes() -> Column:
    def build_scope_key(scope: int) -> Column:
        key_values = (
            F.col(key) if depth < scope else F.lit(0)
            for depth, key in enumerate(ROOM_KEY)
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for value, name in zip([F.lit(scope), *key_values], SCOPE_KEYS)
            )
        )

    return F.inline(F.array(*map(build_scope_key, (CHAIN, BRANCH, ONE_ROOM))))


def with_availability(db: Database, windows: DataFrame) -> DataFrame:
    """Add a `verdict` and availability columns to rows with a branch, a room, and `check_in` and `check_out` dates.

    A room is free for a row if and only if `free_rooms` would list it between 00:00 on the two dates. The verdict is
    `bad_window` (reversed or null dates), `unknown_room`, `free` or `taken`. `free_in_branch` and `free_in_chain` count
    the free rooms. For a taken room, `other_room` is the branch's lowest-numbered free room. Rows are evaluated
    independently and are never cross joined with rooms, so the cost scales with bookings plus rows, not their product.
    """
    is_valid_window = F.col("check_in") <= F.col("check_out")
    request_key = F.struct(*ROOM_KEY, "check_in", "check_out")
    day_bounds = (
        F.unix_date(date_col).cast("long").alias(bound)
        for date_col, bound in (("check_in", "low"), ("check_out", "high"))
    )
    requests = windows.filter(is_valid_window).select(
        request_key.alias("_question"), *day_bounds, _explode_scopes()
    )
    aggregations = {
        "free": (F.sum, F.col("count")),
        "lowest": (F.min, F.col("room_number")),
    }
    scope_metrics = aggregate_enclosing_intervals(
        requests,
        _free_day_intervals(db).select("*", _explode_scopes()),
        SCOPE_KEYS,
        aggregations,
    )

    def pivot_metric(scope: int, metric: str) -> Column:
        return F.max(F.when(F.col("scope") == scope, F.col(metric))).alias(
            f"_{metric}_{scope}"
        )

    metrics = (
        pivot_metric(CHAIN, "free"),
        pivot_metric(BRANCH, "free"),
        pivot_metric(ONE_ROOM, "free"),
        pivot_metric(BRANCH, "lowest"),
    )
    availability = (
        requests.join(scope_metrics, [*SCOPE_KEYS, "low", "high"])
        .groupBy("_question")
        .agg(*metrics)
    )
    rooms = db.children("rooms").select(*ROOM_KEY, F.lit(True).alias("_is_stored"))
    verdict = (
        F.when(~is_valid_window.eqNullSafe(True), "bad_window")
        .when(F.isnull("_is_stored"), "unknown_room")
        .when(F.col(f"_free_{ONE_ROOM}") > 0, "free")
        .otherwise("taken")
    )
    joined = (
        windows.withColumn("_question", request_key)
        .join(availability, "_question", "left")
        .join(rooms, ROOM_KEY, "left")
    )
    return joined.select(
        *windows.columns,
        verdict.alias("verdict"),
        F.when(is_valid_window, F.zeroifnull(f"_free_{BRANCH}")).alias(
            "free_in_branch"
        ),
        F.when(is_valid_window, F.zeroifnull(f"_free_{CHAIN}")).alias("free_in_chain"),
        F.when(verdict == "taken", F.col(f"_lowest_{BRANCH}")).alias("other_room"),
    )


def with_alternative_dates(db: Database, windows: DataFrame) -> DataFrame:
    """Add `is_free` and the nearest available check-in dates, using the same rules as `with_availability`.

    `earlier_check_in` and `later_check_in` are the nearest dates from which the room is free for the same number of
    nights. Both equal `check_in` if the room is free as requested. Stays outside the years 1 to 9999, such as after an
    indefinite booking, are excluded. All three columns are null for an invalid window or an unknown room. Rows are
    evaluated independently.
    """
    day_bounds = (
        F.unix_date(date_col).cast("long").alias(bound)
        for date_col, bound in (("check_in", "low"), ("check_out", "high"))
    )
    nearest_fits = find_nearest_fits(
        windows.select(*ROOM_KEY, *day_bounds),
        _free_day_intervals(db).filter(F.col("count") > 0),
        ROOM_KEY,
    )
    min_start = FIRST_OFFERED
    max_start = LAST_OFFERED - (F.col("high") - F.col("low"))
    check_in_columns = {
        f"{direction}_check_in": F.when(
            F.col(direction).between(min_start, max_start), F.col(direction)
        )
        for direction in ("earlier", "later")
    }
    date_columns = {"check_in": "low", "check_out": "high"} | check_in_columns
    is_free = (F.col("later") == F.col("low")).alias("is_free")
    alternatives = nearest_fits.select(
        *ROOM_KEY,
        is_free,
        *(F.date_from_unix_date(day).alias(name) for name, day in date_columns.items()),
    )
    # Salt the join to handle skew: many rows may request the same room and dates.
    join_keys = [*ROOM_KEY, "check_in", "check_out"]
    key_hash = F.xxhash64(
        *(F.col(key).cast("long") for key in ROOM_KEY), "check_in", "check_out"
    )
    requests, alternatives = (
        df.withColumn("_digest", key_hash) for df in (windows, alternatives)
    )
    salting = Salting.sampled(requests, "_digest")
    row_struct = F.struct(*windows.columns)
    joined = salting.join(
        requests, alternatives, ["_digest", *join_keys], "left", spread_by=row_struct
    )
    return joined.select(*windows.columns, "is_free", *check_in_columns)


def _requested_stays(db: Database) -> DataFrame:
    """Return deduplicated reservation requests with their room and dates."""
    check_in = F.coalesce("event_time", "requested_at").cast("date")
    check_out = F.coalesce(
        as_date("end_time"), F.add_months(check_in, DEFAULT_STAY_MONTHS)
    )
    date_columns = (
        check_in.alias("check_in"),
        check_out.alias("check_out"),
        as_date("requested_at").alias("requested_on"),
    )
    return (
        db["desk_requests"]
        .filter(F.col("kind") == "reservation")
        .select("request_number", *ROOM_KEY, *date_columns)
        .distinct()
    )


def reservation_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether each reservation request's room is free on its dates, with branch and chain availability.

    Check-in defaults to the request date, and check-out to three months after check-in. All stored rentals and
    reservations are considered, regardless of when they were entered.
    """
    db = Database.open(spark, source)
    return with_availability(db, _requested_stays(db)).drop(*ROOM_KEY, "requested_on")


def reservation_alternatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest available dates for a stay of equal length, for each reservation request whose room is taken.

    Covers the requests that `reservation_availability` marks as `taken`. `earlier_check_in` is null if it would fall
    before the request date, and `later_check_in` is null if the room is booked until the end of the year 9999.
    """
    db = Database.open(spark, source)
    earlier_check_in = F.col("earlier_check_in")
    unavailable = (
        with_alternative_dates(db, _requested_stays(db))
        .filter("NOT is_free")
        .drop("is_free")
    )
    return unavailable.withColumn(
        "earlier_check_in",
        F.when(earlier_check_in >= F.col("requested_on"), earlier_check_in),
    ).drop("requested_on")
