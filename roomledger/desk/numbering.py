"""Assign gapless sequential IDs to accepted requests, in request order."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.desk.checks import missing
from roomledger.functions.lists import explode_fields
from roomledger.operators.frames import ROW_ID, union_by_name, with_row_id
from roomledger.operators.running import (
    AggregateSpecs,
    order_by_number,
    make_running_aggregator,
)
from roomledger.sources.database import Database
from roomledger.sources.views import tasks

# Maps each serial ID column (unique across all branches) to a function that reads the rows holding its existing values.
SERIAL_SOURCES: dict[str, Callable[[Database], DataFrame]] = {
    "branch_number": lambda db: db["branches"],
    "employee_num": lambda db: db["employees"],
    "guest_num": lambda db: db["guests"],
    "reservation_number": lambda db: db["reservations"],
    "rental_number": lambda db: db["rentals"],
    "bill_number": lambda db: db["bills"],
    "record_number": lambda db: db["meter_records"],
    "service_number": lambda db: db["room_services"],
    "entry_number": lambda db: db["inventory_entries"],
    "inspection_number": lambda db: db["inspections"],
    "damage_number": lambda db: db["inspections"].select(
        explode_fields("damages", "damage_number")
    ),
    "maintenance_number": lambda db: union_by_name(
        [tasks(db["inspections"]), db["maintenance_tasks"]]
    ),
}


def assign_ids(
    db: Database, validated: DataFrame, kinds_by_id: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Populate each ID column for the accepted requests whose kind generates that ID.

    An ID column is either a key of `SERIAL_SOURCES` or "line_number", which continues from `last_line` within each
    `bill_number`. Kinds that generate the same ID share one sequence. Already assigned serials are preserved.
    """
    conditions = {
        id_col: missing("reject") & F.col("kind").isin(*kinds)
        for id_col, kinds in kinds_by_id.items()
    }
    needs_line = conditions.pop("line_number", None)
    numbered = _assign_serials(db, validated, conditions) if conditions else validated
    return (
        numbered
        if needs_line is None
        else _assign_line_numbers(numbered, needs_line & ~missing("bill_number"))
    )


def materialize_and_assign_ids(
    db: Database,
    validated: DataFrame,
    kinds_by_id: Mapping[str, Sequence[str]],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `assign_ids` on wide, expensive-to-validate requests, materializing them first and sorting them only once.

    Serials and line numbers need different sort orders. When both are assigned, only the columns that the IDs depend
    on go through those two passes.
    """
    if "line_number" not in kinds_by_id or len(kinds_by_id) == 1:
        return assign_ids(db, materialize(validated), kinds_by_id)
    materialized = materialize(with_row_id(validated))
    required_cols = {
        ROW_ID,
        "request_number",
        "kind",
        "reject",
        "bill_number",
        "last_line",
        *kinds_by_id,
    }
    ids = assign_ids(
        db,
        materialized.select(
            [name for name in materialized.columns if name in required_cols]
        ),
        kinds_by_id,
    )
    return (
        materialized.drop(*kinds_by_id)
        .join(ids.select(ROW_ID, *kinds_by_id), ROW_ID, "left")
        .drop(ROW_ID)
    )


def _accumulate_in_request_order(
    validated: DataFrame, keys: Sequence[str], aggregates: AggregateSpecs
) -> DataFrame:
    """Compute running aggregates per key, ordered by request number.

    The request number alone distinguishes rows, so block boundaries are computed from only it and the keys.
    """
    return make_running_aggregator(
        validated.select(*keys, "request_number"),
        keys,
        order_by_number("request_number"),
    )(validated, aggregates)


def _get_max_serial(db: Database, serial: str) -> Column:
    """Return the largest stored ID, with the last assigned ID as a lower bound for Parquet predicate pushdown."""
    records = SERIAL_SOURCES[serial](db)
    last_id = db.serials.get(serial)
    if last_id is not None:
        records = records.filter(F.col(serial) > last_id)
    return records.select(F.coalesce(F.max(serial), F.lit(last_id or 0))).scalar()


def _assign_serials(
    db: Database, validated: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    conditions = {
        serial: needs_id & missing(serial) if serial in validated.columns else needs_id
        for serial, needs_id in conditions.items()
    }
    counts = {
        f"_earlier_{serial}": (F.sum, needs_id.cast("int"))
        for serial, needs_id in conditions.items()
    }
    id_cols = {}
    for serial, needs_id in conditions.items():
        next_id = F.when(
            needs_id,
            _get_max_serial(db, serial) + F.zeroifnull(f"_earlier_{serial}") + 1,
        )
        id_cols[serial] = (
            next_id.otherwise(F.col(serial)) if serial in validated.columns else next_id
        )
    return (
        _accumulate_in_request_order(validated, [], counts)
        .withColumns(id_cols)
        .drop(*counts)
    )


def _assign_line_numbers(validated: DataFrame, needs_line: Column) -> DataFrame:
    counts = {"line_number": (F.sum, needs_line.cast("int"))}
    next_line = F.zeroifnull("last_line") + F.zeroifnull("line_number") + 1
    with_counts = _accumulate_in_request_order(validated, ["bill_number"], counts)
    return with_counts.withColumn(
        "line_number", F.when(needs_line, next_line.cast("int"))
    )
