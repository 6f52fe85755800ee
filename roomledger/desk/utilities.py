"""Electricity and water charges from meter readings.

Each reading is charged for the units used since the room's previous reading. A late-arriving reading covers some
units already charged to the next reading, so that reading is repriced. Each unit is therefore billed exactly once,
regardless of how the log is split across runs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk.checks import accepted, set_reject_reason, missing, select_results
from roomledger.desk.lines import bill_line, record_lines
from roomledger.desk.lookups import with_charge_time, with_open_bill
from roomledger.desk.posting import Posting, Rule, read_journal, post_requests
from roomledger.functions.money import MONEY_TYPE
from roomledger.functions.times import as_date
from roomledger.operators.frames import build_lookup_table, union_by_name
from roomledger.operators.merge import patch_children
from roomledger.operators.running import order_by_time, running
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import ROOM_KEY

CHARGES_TABLE = "utility_charges"
UTILITIES = ["electricity", "water"]
FEE_COLUMNS = [f"{utility}_fee" for utility in UTILITIES]

# Columns needed to price the next reading. The first two are the sort key for a room's readings.
READING_COLUMNS = [
    "recorded_time",
    "request_number",
    "electricity_units",
    "water_units",
]


def _compute_exact_fee(utility: str) -> Column:
    units_used = F.col(f"{utility}_units").cast("long") - F.col(
        f"previous.{utility}_units"
    )
    return units_used * F.col(f"{utility}_rate")


def _get_adjacent_readings(db: Database, new_readings: DataFrame) -> DataFrame:
    """Return each affected room's stored charges from its earliest new reading onward, plus the preceding reading.

    The preceding reading is either in `latest_readings` or in the next charge's `previous` column, so older charges
    don't need to be scanned.
    """
    earliest_by_room = build_lookup_table(
        new_readings, ROOM_KEY, F.min("recorded_time").alias("_earliest")
    )
    is_before = F.col("recorded_time") < F.col("_earliest")
    first_day = new_readings.agg(F.min("recorded_day").cast("string")).first()[0]
    later_charges = db[CHARGES_TABLE].filter(
        F.col("recorded_day") >= F.lit(first_day).cast("date")
    )
    later_charges = later_charges.join(earliest_by_room, ROOM_KEY).filter(~is_before)
    previous_readings = union_by_name(
        [
            later_charges.select(*ROOM_KEY, "_earliest", "previous.*"),
            db["latest_readings"].join(earliest_by_room, ROOM_KEY),
        ]
    )
    other_charges = later_charges.join(
        new_readings.select("request_number"), "request_number", "left_anti"
    )
    return union_by_name([other_charges, previous_readings.filter(is_before)])


def _price_readings(posting: Posting, readings: DataFrame) -> DataFrame:
    """Compute `previous`, the fees and `amount` for new readings and for stored charges that directly follow one.

    A room's first reading has null fees, and a meter replacement produces a negative fee. `kind` is non-null only
    for new readings.
    """
    if CHARGES_TABLE in posting.db:
        readings = posting.scratch.write(
            union_by_name(
                [readings, _get_adjacent_readings(posting.db, accepted(readings))]
            )
        )
    valid_reading = F.when(missing("reject"), F.struct(*READING_COLUMNS))
    is_new = ~missing("kind")
    running_aggs = {
        "previous": (F.max, valid_reading),
        "_previous_new": (F.max, F.when(is_new, valid_reading)),
    }
    return (
        running(
            readings,
            ROOM_KEY,
            order_by_time("recorded_time", "request_number"),
            running_aggs,
        )
        .withColumn("previous_request", F.col("previous.request_number"))
        .withColumns(
            {
                fee: _compute_exact_fee(utility).try_cast(MONEY_TYPE)
                for fee, utility in zip(FEE_COLUMNS, UTILITIES)
            }
        )
        .withColumn(
            "amount",
            (F.col("electricity_fee") + F.col("water_fee")).try_cast(MONEY_TYPE),
        )
        .filter(is_new | (F.col("previous") == F.col("_previous_new")))
        .drop("_previous_new", "_earliest")
    )


def _with_reading_charge_time(_: Posting, requests: DataFrame) -> DataFrame:
    return with_charge_time(requests, "meter.cost_time")


def _union_streamed_readings(posting: Posting, requests: DataFrame) -> DataFrame:
    """Append the readings written by the streaming job since the last run, preserving their record numbers."""
    readings = requests.withColumn("streamed", F.lit(False))
    if CHARGES_TABLE in posting.db:
        last_billed_number = (
            posting.db["utility_costs"]
            .agg(F.zeroifnull(F.max("cost_number")))
            .first()[0]
        )
        journal = read_journal(
            posting.db, f"{requests.schema.toDDL()}, record_number bigint"
        )
        unbilled = journal.filter(
            METER_READING_RULE.applies() & (F.col("record_number") > last_billed_number)
        )
        readings = union_by_name(
            [readings, unbilled.withColumn("streamed", F.lit(True))]
        )
    return _with_reading_charge_time(posting, readings)


def _validate_readings(_: Posting, billed: DataFrame) -> DataFrame:
    readings = set_reject_reason(
        billed,
        incomplete=missing("branch_number")
        | missing("room_number")
        | missing("event_time"),
        no_bill=missing("bill_number"),
    )
    time_columns = F.col("event_time").alias("recorded_time"), as_date(
        "event_time"
    ).alias("recorded_day")
    return readings.select("*", "meter.*", *time_columns)


def _validate_and_price_readings(posting: Posting, billed: DataFrame) -> DataFrame:
    item_name = F.concat(
        F.lit(f"{tariffs.UTILITY_ITEM} for Room "), F.col("room_number").cast("string")
    )
    line = bill_line(item_name, F.col("amount"), F.lit(tariffs.PENDING))
    return (
        _price_readings(posting, _validate_readings(posting, billed))
        .filter(~missing("kind"))
        .select("*", line)
    )


def _write_charges(posting: Posting, charges: DataFrame) -> None:
    latest_readings = charges.groupBy(*ROOM_KEY).agg(
        F.max(F.struct(*READING_COLUMNS)).alias("reading")
    )
    posting.add(CHARGES_TABLE, charges)
    posting.add("latest_readings", latest_readings.select(*ROOM_KEY, "reading.*"))
    has_electricity, has_water = (
        _compute_exact_fee(utility).isNotNull() for utility in UTILITIES
    )
    fee_overflowed = has_electricity & missing("electricity_fee") | has_water & missing(
        "water_fee"
    )
    posting.warn(
        charges.filter(
            fee_overflowed | has_electricity & has_water & missing("amount")
        ),
        "fee_out_of_range",
    )


def _update_line_amounts(bills: DataFrame, changes: DataFrame) -> DataFrame:
    changes = changes.select(
        "bill_number", "line_number", F.struct("amount").alias("new")
    )
    return patch_children(
        bills,
        changes,
        "bill_lines",
        lambda line, change: line.withField("amount", change.amount),
    )


def _update_fees(costs: DataFrame, changes: DataFrame) -> DataFrame:
    joined = costs.join(
        changes.select("cost_number", F.struct(*FEE_COLUMNS).alias("new")),
        "cost_number",
        "left",
    )
    updated_fees = {
        fee: F.when(missing("new"), F.col(fee)).otherwise(F.col(f"new.{fee}"))
        for fee in FEE_COLUMNS
    }
    return joined.withColumns(updated_fees).select(costs.columns)


def _write_billed_readings(posting: Posting, readings: DataFrame) -> None:
    cost_time = F.coalesce("cost_time", "requested_at")
    posting.add("meter_records", readings.filter(~F.col("streamed")))
    posting.add(
        "utility_costs", readings, cost_number="record_number", cost_time=cost_time
    )
    posting.add("utility_cost_records", readings, cost_number="record_number")
    record_lines(posting, readings)
    charges = readings
    if CHARGES_TABLE in posting.db:
        charges = posting.scratch.write(_price_readings(posting, readings))
        repriced = charges.filter(missing("kind")).withColumnRenamed(
            "record_number", "cost_number"
        )
        posting.edit("bills", repriced, _update_line_amounts)
        posting.edit("utility_costs", repriced, _update_fees)
    _write_charges(posting, charges)


def _write_unbilled_readings(posting: Posting, readings: DataFrame) -> None:
    posting.add("meter_records", readings)
    _write_charges(posting, posting.scratch.write(_price_readings(posting, readings)))


METER_READING_RULE = Rule(
    kinds=["meter_reading"],
    arguments=[
        *ROOM_KEY,
        "rental_number",
        "event_time",
        "meter",
        "discount",
        "employee_num",
    ],
    check=_union_streamed_readings,
    search=with_open_bill,
    settle=_validate_and_price_readings,
    record=_write_billed_readings,
    draws=["record_number", "line_number"],
)

# Stores and prices readings without updating bills. The next run of `METER_READING_RULE` bills them.
UNBILLED_READING_RULE = replace(
    METER_READING_RULE,
    check=_with_reading_charge_time,
    settle=_validate_readings,
    record=_write_unbilled_readings,
    draws=["record_number"],
)


def utility_billing(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Price each meter reading at its own rates and charge it to the rental's bill that was open at the time.

    Includes readings already priced by the streaming job. If a late-arriving reading precedes a billed one, the
    billed reading's line and cost are corrected. Also writes `meter_records`, `utility_costs`, their link table
    (`utility_cost_records`) and `utility_charges`. A fee that overflows `MONEY_TYPE` is set to null and logged in
    `posting_warnings`.

    Reject reasons: `incomplete` (missing branch, room or reading time), `no_bill`.
    """
    processed = post_requests(Database.open(spark, source), target, METER_READING_RULE)
    return select_results(
        processed,
        "bill_number",
        "line_number",
        "line.item_name",
        *FEE_COLUMNS,
        "amount",
    )
