"""Repairs for known data quality issues in the stored tables.

Each `repair_*` function returns the full repaired table, followed by audit columns that describe the change to each
row. The accompanying query shows the effect of that repair in isolation; `plans.repair` applies them all.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import lists
from roomledger.functions.times import make_duration, start_of_day
from roomledger.operators.frames import union_by_name
from roomledger.operators.sampling import exact_sample_predicate
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release
from roomledger.sources.views import RETURNED, ROOM_KEY, WITHDRAWN, periods, tasks

PHONE_LIMIT = 3
PHONE_OWNER_TABLES = {"guest": "guests", "employee": "employees"}

# The two valid maintenance categories, and the incorrect labels that map to each.
CATEGORY_CORRECTIONS = {
    "Repairing": [
        "Seafood",
        "Beverages",
        "Dairy",
        "Shell fish",
        "Produce",
        "Meat",
        "Cereals",
        "Confections",
    ],
    "Replacing Parts": ["Grain", "Snails", "Poultry", "Building"],
}

WITHDRAWAL_PERCENT = 54
RELABEL_SEED = 0
FILL_QUANTITY = 7
PAYMENT_DELAY_MINUTES = 30


class RepairValidationError(Exception):
    """Raised when a repaired table fails validation and is therefore not published."""


def repair_phones(owners: DataFrame) -> DataFrame:
    """Keep each owner's first `PHONE_LIMIT` phones in lexicographic order; move the rest to `dropped_phones`."""
    sorted_phones = F.sort_array("phones")
    excess = lists.length("phones") - PHONE_LIMIT
    return owners.withColumns(
        {
            "phones": F.when(
                excess > 0, F.slice(sorted_phones, 1, PHONE_LIMIT)
            ).otherwise(F.col("phones")),
            "dropped_phones": F.when(
                excess > 0, F.slice(sorted_phones, PHONE_LIMIT + 1, excess)
            ),
        }
    )


def require_phone_limit(owners: DataFrame) -> None:
    if not owners.filter(lists.length("phones") > PHONE_LIMIT).isEmpty():
        raise RepairValidationError(
            f"some owners still have more than {PHONE_LIMIT} phones"
        )


def phone_limit_repair(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Publish guests and employees with at most three phones each; return each owner's kept and dropped phones."""
    db = Database.open(spark, source)
    release = Release(spark, target, db, "phone_limit_repair")

    def truncate_phones(owner_type: str) -> DataFrame:
        table = PHONE_OWNER_TABLES[owner_type]
        repaired = repair_phones(db[table])
        require_phone_limit(release.replace(table, repaired.drop("dropped_phones")))
        return repaired.filter(lists.length("phones") > 0).select(
            F.lit(owner_type).alias("owner_type"),
            F.col(f"{owner_type}_num").alias("owner_num"),
            lists.join_sorted("phones").alias("kept"),
            lists.join_sorted("dropped_phones").alias("dropped"),
        )

    reports = run_concurrently(spark, truncate_phones, PHONE_OWNER_TABLES)
    release.publish()
    return union_by_name(reports)


def _requestor_field(inspections: DataFrame) -> list[str]:
    """Return `["requestor_num"]` if a previous repair added that field to the task schema, else an empty list."""
    task_schema = (
        inspections.schema["damages"].dataType.elementType["maintenance"].dataType
    )
    return [name for name in task_schema.names if name == "requestor_num"]


def _task_repair_columns(
    inspections: DataFrame, get_field: Callable[[str], Column]
) -> dict[str, Column]:
    """Return a task's corrected category and its requestor, which defaults to its lowest-numbered employee."""
    corrections = (
        F.when(get_field("category").isin(incorrect), correct)
        for correct, incorrect in CATEGORY_CORRECTIONS.items()
    )
    existing_requestor = map(get_field, _requestor_field(inspections))
    return {
        "category": F.coalesce(*corrections, get_field("category")),
        "requestor_num": F.coalesce(
            *existing_requestor, F.array_min(get_field("employee_nums"))
        ),
    }


def repair_tasks(inspections: DataFrame) -> DataFrame:
    """Correct the category of every maintenance task, and add the `requestor_num` field."""

    def repair_damage(damage: Column) -> Column:
        for name, value in _task_repair_columns(
            inspections, damage.maintenance.getField
        ).items():
            damage = damage.withField(f"maintenance.{name}", value)
        return damage

    return inspections.withColumn("damages", F.transform("damages", repair_damage))


def task_changes(inspections: DataFrame) -> DataFrame:
    """Return each task's requestor and category after `repair_tasks`, with `lacks_requestor` and `relabelled` flags."""
    repaired = _task_repair_columns(inspections, F.col)
    return tasks(
        inspections, "category", "employee_nums", *_requestor_field(inspections)
    ).select(
        "maintenance_number",
        repaired["requestor_num"].alias("requestor_num"),
        repaired["requestor_num"].isNull().alias("lacks_requestor"),
        repaired["category"].alias("category"),
        (~repaired["category"].eqNullSafe(F.col("category"))).alias("relabelled"),
    )


def task_counts(inspections: DataFrame) -> dict[str, Column]:
    """Return per-inspection counts of all `tasks`, and of those `with_requestor` or `relabelled` by `repair_tasks`."""

    def count_tasks(predicate: Callable[[Column, dict[str, Column]], Column]) -> Column:
        tasks = F.array_compact("damages.maintenance")
        return lists.length(
            F.filter(
                tasks,
                lambda task: predicate(
                    task, _task_repair_columns(inspections, task.getField)
                ),
            )
        )

    return {
        "tasks": count_tasks(lambda task, repaired: F.lit(True)),
        "with_requestor": count_tasks(
            lambda task, repaired: repaired["requestor_num"].isNotNull()
        ),
        "relabelled": count_tasks(
            lambda task, repaired: ~repaired["category"].eqNullSafe(task.category)
        ),
    }


def tasks_without_requestor(repaired_inspections: DataFrame) -> DataFrame:
    repaired_tasks = tasks(repaired_inspections, "status", "category", "requestor_num")
    return repaired_tasks.filter(F.col("requestor_num").isNull()).drop("requestor_num")


def maintenance_repair(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Publish the inspections with their tasks repaired, and `tasks_without_requestor` for follow-up."""
    db = Database.open(spark, source)
    release = Release(spark, target, db, "maintenance_repair")
    repaired_inspections = release.replace(
        "inspections", repair_tasks(db["inspections"])
    )
    release.replace(
        "tasks_without_requestor", tasks_without_requestor(repaired_inspections)
    )
    release.publish()
    return task_changes(db["inspections"])


def is_new(key: str, watermark: int | None) -> Column:
    """Return whether a row's key is above the previous repair's high watermark; always true if there is none."""
    return F.lit(True) if watermark is None else F.col(key) > watermark


def repair_entry_types(
    entries: DataFrame, percent: int, seed: int, condition: Column | bool = True
) -> DataFrame:
    """Relabel a seeded, exact-size sample of the entries as withdrawals; adds `old_type` and `chosen`."""
    is_sampled = (
        exact_sample_predicate(
            entries.filter(F.lit(condition)), "entry_number", percent, seed
        )
        & condition
    )
    return entries.withColumns(
        {
            "entry_type": F.when(is_sampled, WITHDRAWN).otherwise(F.col("entry_type")),
            "old_type": F.col("entry_type"),
            "chosen": is_sampled,
        }
    )


def inventory_relabel_sample(
    spark: SparkSession,
    source: Source,
    *,
    percent: int = WITHDRAWAL_PERCENT,
    seed: int = RELABEL_SEED,
) -> DataFrame:
    """Show which entries become withdrawals. The seed determines the sample, regardless of row order or partitioning."""
    return repair_entry_types(
        Database.open(spark, source)["inventory_entries"], percent, seed
    ).select(
        "entry_number", "old_type", "chosen", F.col("entry_type").alias("new_type")
    )


def repair_quantities(
    entries: DataFrame, fill: int, condition: Column | bool = True
) -> DataFrame:
    """Reset the quantity of entries without a `supply_number`, and double returned quantities; adds `old_quantity`.

    A reset quantity is `fill` if the entry has a `returning_supply_number`, else null. Doubling widens to bigint.
    """
    if not 1 <= fill <= 10:
        raise ValueError(f"the fill quantity must lie between 1 and 10, not {fill}")
    quantity = (
        F.when(F.col("supply_number").isNotNull(), F.col("quantity"))
        .when(F.col("returning_supply_number").isNotNull(), fill)
        .cast("long")
    )
    factor = F.when(F.col("entry_type") == RETURNED, 2).otherwise(1)
    new_quantity = F.when(F.lit(condition), quantity * factor).otherwise(
        F.col("quantity")
    )
    return entries.withColumns(
        {"quantity": new_quantity, "old_quantity": F.col("quantity")}
    )


def inventory_quantity_repair(
    spark: SparkSession, source: Source, *, fill: int = FILL_QUANTITY
) -> DataFrame:
    """Return each inventory entry's quantity before and after `repair_quantities`."""
    return repair_quantities(
        Database.open(spark, source)["inventory_entries"], fill
    ).select(
        "entry_number",
        "entry_type",
        "old_quantity",
        F.col("quantity").alias("new_quantity"),
    )


def repair_transaction_times(db: Database, watermark: int | None = None) -> DataFrame:
    """Set each payment's `transaction_time` to 30 minutes after its latest bill; adds `repaired`.

    `created_time` becomes 30 minutes before the old `transaction_time`, and `modified_time` becomes the old
    `created_time`. Transactions at or below the previous repair's `watermark` are skipped if their time is still correct.
    """
    latest_bill_times = (
        db["bills"]
        .groupBy("transaction_number")
        .agg(F.max("created_time").alias("billed_time"))
    )
    delay = make_duration(minutes=PAYMENT_DELAY_MINUTES)
    is_misdated = ~F.col("transaction_time").eqNullSafe(F.col("billed_time") + delay)
    needs_repair = F.col("billed_time").isNotNull() & (
        is_new("transaction_number", watermark) | is_misdated
    )
    new_times = {
        "transaction_time": F.col("billed_time") + delay,
        "created_time": F.col("transaction_time") - delay,
        "modified_time": F.col("created_time"),
    }
    return (
        db["money_transactions"]
        .join(latest_bill_times, "transaction_number", "left")
        .withColumns(
            {
                name: F.when(needs_repair, time).otherwise(F.col(name))
                for name, time in new_times.items()
            }
        )
        .withColumn("repaired", needs_repair)
        .drop("billed_time")
    )


def transaction_time_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction's three timestamps after `repair_transaction_times`."""
    return repair_transaction_times(Database.open(spark, source)).select(
        "transaction_number",
        "repaired",
        "transaction_time",
        "created_time",
        "modified_time",
    )


def repair_inspection_rooms(inspections: DataFrame, rentals: DataFrame) -> DataFrame:
    """Set each inspection's branch and room to those of its rental, or null if that is unknown; adds `changed`."""
    rental_rooms = rentals.select("rental_number", F.struct(*ROOM_KEY).alias("rented"))
    room_columns = {name: F.col(f"rented.{name}") for name in ROOM_KEY}
    same_branch, same_room = (
        F.col(name).eqNullSafe(value) for name, value in room_columns.items()
    )
    return (
        inspections.join(rental_rooms, "rental_number", "left")
        .withColumns(room_columns | {"changed": ~(same_branch & same_room)})
        .select(*inspections.columns, "changed")
    )


def inspection_room_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inspection's branch and room after `repair_inspection_rooms`."""
    db = Database.open(spark, source)
    repaired = repair_inspection_rooms(db["inspections"], db["rentals"])
    return repaired.select("inspection_number", *ROOM_KEY, "changed")


def repair_rental_ends(db: Database) -> DataFrame:
    """Set each rental's `end_time` to the start of its last billed day, or null; adds `old_end_time` and `changed`."""
    last_period_ends = (
        periods(db)
        .groupBy("rental_number")
        .agg(F.max("period_end").alias("billed_until"))
    )
    return (
        db["rentals"]
        .join(last_period_ends, "rental_number", "left")
        .withColumns(
            {
                "end_time": start_of_day("billed_until"),
                "old_end_time": F.col("end_time"),
            }
        )
        .withColumn("changed", ~F.col("end_time").eqNullSafe(F.col("old_end_time")))
        .drop("billed_until")
    )


def rental_end_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental's end time before and after `repair_rental_ends`."""
    return repair_rental_ends(Database.open(spark, source)).select(
        "rental_number",
        "old_end_time",
        F.col("end_time").alias("new_end_time"),
        "changed",
    )
