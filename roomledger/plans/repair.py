"""The full data repair job: applies all repairs in order and publishes them as one release."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import lists
from roomledger.operators.frames import union_by_name, pad_missing_groups
from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.quality import repairs
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release
from roomledger.sources.schemas import PRIMARY_KEYS

REPORT_TABLE = "repair_report"
METRICS_NAME = "repair_tally"


def _with_repair_metrics(
    db: Database,
    table: str,
    repaired_df: DataFrame,
    **sections: tuple[Column | int, Column],
) -> DataFrame:
    """Select the table's columns plus a struct with each section's examined and affected counts for the row."""

    def build_metrics_struct(section: str) -> Column:
        examined, affected = (
            F.zeroifnull(F.lit(count).cast("int")) for count in sections[section]
        )
        return F.struct(examined.alias("examined"), affected.alias("affected")).alias(
            section
        )

    return repaired_df.select(
        *db[table].columns,
        F.struct(*map(build_metrics_struct, sections)).alias(METRICS_NAME),
    )


def _plan_repairs(
    db: Database, seed: int, fill: int
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per table that chains its repairs in order. No repair reads changes made to another table."""
    high_water_marks = dict(db[REPORT_TABLE].select("section", "last_key").collect())

    def build_inspections() -> DataFrame:
        task_counts_df = db["inspections"].withColumns(
            repairs.task_counts(db["inspections"])
        )
        repaired_df = repairs.repair_inspection_rooms(
            repairs.repair_tasks(task_counts_df), db["rentals"]
        )
        task_metrics = {
            "task_requestor": "with_requestor",
            "task_category": "relabelled",
        }
        task_metrics = {
            section: (F.col("tasks"), F.col(affected_col))
            for section, affected_col in task_metrics.items()
        }
        return _with_repair_metrics(
            db,
            "inspections",
            repaired_df,
            **task_metrics,
            inspection_room=(1, F.col("changed")),
        )

    def build_phone_table(owner: str, table: str) -> DataFrame:
        kept_count = lists.length("phones")
        dropped_count = lists.length("dropped_phones")
        return _with_repair_metrics(
            db,
            table,
            repairs.repair_phones(db[table]),
            **{f"{owner}_phones": (kept_count + dropped_count, dropped_count)},
        )

    def build_entries() -> DataFrame:
        is_new = repairs.is_new("entry_number", high_water_marks.get("entry_type"))
        relabelled_df = repairs.repair_entry_types(
            db["inventory_entries"], repairs.WITHDRAWAL_PERCENT, seed, is_new
        )
        sections = {
            "entry_type": (is_new, F.col("chosen")),
            "entry_quantity": (is_new, is_new & F.isnull("supply_number")),
        }
        return _with_repair_metrics(
            db,
            "inventory_entries",
            repairs.repair_quantities(relabelled_df, fill, is_new),
            **sections,
        )

    def build_transactions() -> DataFrame:
        repaired_df = repairs.repair_transaction_times(
            db, high_water_marks.get("transaction_time")
        )
        return _with_repair_metrics(
            db,
            "money_transactions",
            repaired_df,
            transaction_time=(1, F.col("repaired")),
        )

    def build_rentals() -> DataFrame:
        return _with_repair_metrics(
            db,
            "rentals",
            repairs.repair_rental_ends(db),
            rental_end=(1, F.col("changed")),
        )

    builders = {
        "inventory_entries": build_entries,
        "inspections": build_inspections,
        "money_transactions": build_transactions,
    }
    phone_builders = {
        table: partial(build_phone_table, owner, table)
        for owner, table in repairs.PHONE_OWNER_TABLES.items()
    }
    return builders | phone_builders | {"rentals": build_rentals}


def _build_report(repaired_tables: dict[str, DataFrame]) -> DataFrame:
    def explode_metrics(table: str, df: DataFrame) -> DataFrame:
        sections = df.schema[METRICS_NAME].dataType.names
        section_metrics = F.inline(
            F.array(
                *(
                    F.col(METRICS_NAME)[name].withField("section", F.lit(name))
                    for name in sections
                )
            )
        )
        return pad_missing_groups(
            df.select(section_metrics, F.col(PRIMARY_KEYS[table]).alias("key")),
            "section",
            sections,
        )

    sums = (
        F.zeroifnull(F.sum(column)).alias(column) for column in ("examined", "affected")
    )
    metrics_df = union_by_name(
        explode_metrics(table, df) for table, df in repaired_tables.items()
    )
    return metrics_df.groupBy("section").agg(*sums, F.max("key").alias("last_key"))


def database_repair_run(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    seed: int = repairs.RELABEL_SEED,
    fill: int = repairs.FILL_QUANTITY,
) -> DataFrame:
    """Repair tasks, phones, inventory, payment times, inspection rooms and rental ends, and publish them.

    Returns the number of records each section examined and affected. A restarted run reuses completed tables. The job
    is safe to rerun as the database grows: `repair_report` stores each section's high-water mark, so no entry is
    relabelled or doubled twice, and a payment's time is recomputed only if its bills changed.
    """
    db = Database.open(spark, source)
    release = Release(spark, target, db, "database_repair_run")
    checkpoint = ReleaseCheckpoint(release, db, seed=seed, fill=fill)
    builders = _plan_repairs(db, seed, fill)

    def write_table(name: str) -> DataFrame:
        # Keep the metrics in the data files but out of the table schema, so reporting doesn't recompute any repair.
        repaired_df = checkpoint.table(name, builders[name])
        release.tables[name] = replace(
            release.tables[name], schema=repaired_df.drop(METRICS_NAME).schema.toDDL()
        )
        if name in repairs.PHONE_OWNER_TABLES.values():
            repairs.require_phone_limit(repaired_df)
        if name == "inspections":
            checkpoint.table(
                "tasks_without_requestor",
                lambda: repairs.tasks_without_requestor(repaired_df),
            )
        return repaired_df

    repaired_tables = dict(
        zip(builders, run_concurrently(spark, write_table, builders))
    )
    checkpoint.table(REPORT_TABLE, lambda: _build_report(repaired_tables))
    return release.publish()[REPORT_TABLE].drop("last_key")
