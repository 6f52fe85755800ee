"""Views and column expressions over the stored tables, shared by reports and jobs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.filters import equals, in_date_range, overlaps_window
from roomledger.functions.lists import explode_fields
from roomledger.sources.database import Database

PURCHASED, RETURNED, WITHDRAWN = "P", "R", "W"

ROOM_KEY = ["branch_number", "room_number"]


def party() -> Column:
    """Return an array of a rental's distinct guests: the primary guest, then the second guest if there is one."""
    has_second_guest = F.col("guest2_num") != F.col("guest_num")
    return F.when(has_second_guest, F.array("guest_num", "guest2_num")).otherwise(
        F.array("guest_num")
    )


def explode_stays(rentals: DataFrame) -> DataFrame:
    """Explode rentals into one row per rental and guest, with the guest in `guest_num`."""
    return rentals.withColumn("guest_num", F.explode(party())).drop("guest2_num")


def periods(db: Database) -> DataFrame:
    """Return the bills that cover a rental period."""
    return db["bills"].filter(F.col("period_start").isNotNull())


def max_line_number() -> Column:
    """Return a bill's highest line number, or null if it has no lines."""
    return F.array_max("bill_lines.line_number")


def rentals_during(db: Database, start: datetime, end: datetime) -> DataFrame:
    return db.around("rentals", "end_time", start).filter(
        overlaps_window("start_time", "end_time", start, end)
    )


def get_transactions(
    db: Database, kind: str, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    in_range = in_date_range("transaction_time", first_day, last_day)
    return db.around(
        "money_transactions", "transaction_time", first_day, last_day
    ).filter(equals("kind", kind) & in_range)


def tasks(inspections: DataFrame, *fields: str) -> DataFrame:
    """Return each maintenance task's number and the given fields, with its inspection and rental numbers."""
    task_fields = explode_fields("damages.maintenance", "maintenance_number", *fields)
    return inspections.select("inspection_number", "rental_number", task_fields).dropna(
        subset="maintenance_number"
    )


def catalog(db: Database, kind: str) -> DataFrame:
    return db["catalog_entries"].filter(F.col("kind") == kind)


def get_supplies(db: Database) -> DataFrame:
    column_mapping = {"catalog_number": "supply_number", "entry_name": "supply_name"}
    return (
        catalog(db, "supply")
        .withColumnsRenamed(column_mapping)
        .drop("kind", "description")
    )


def get_stock_movements(entries: DataFrame) -> DataFrame:
    """Return inventory entries that reference a supply, with both supply columns coalesced into `supply_number`."""
    supply_number = F.coalesce("supply_number", "returning_supply_number")
    return entries.withColumn("supply_number", supply_number).filter(
        F.col("supply_number").isNotNull()
    )


def get_withdrawals(db: Database) -> DataFrame:
    return get_stock_movements(
        db["inventory_entries"].filter(F.col("entry_type") == WITHDRAWN)
    )


def stock_change() -> Column:
    """Return an inventory entry's signed stock change, or 0 for unknown types and null quantities."""
    entry_type = F.col("entry_type")
    quantity = F.col("quantity").cast("long")
    change = F.when(entry_type.isin(PURCHASED, RETURNED), quantity).when(
        entry_type == WITHDRAWN, -quantity
    )
    return F.zeroifnull(change)


def sum_quantity(entry_type: str) -> Column:
    """Return an aggregate that sums the quantity of entries of the given type, or is null if there are none."""
    return F.sum(F.when(F.col("entry_type") == entry_type, F.col("quantity")))
