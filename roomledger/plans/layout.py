"""Partition and cluster tables to match their query patterns, in place of indexes."""

from pyspark.sql import DataFrame, SparkSession

from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.quality.profile import row_counts
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source, StoredTable
from roomledger.sources.release import Release
from roomledger.sources.schemas import (
    JOB_SCHEMAS,
    JOURNAL_TABLE,
    UPSERT_TABLES,
    month_partitioning,
)

# Columns that reports and jobs filter each table on. Each sort order ends in a unique key, so range partitioning
# can split even a skewed value that covers a third of the rows.
SORT_ORDERS = {
    "branches": ["branch_number"],
    "employees": ["branch_number", "employee_num"],
    "guests": ["guest_num"],
    "reservations": ["check_out", "reservation_number"],
    "rentals": ["end_time", "rental_number"],
    "bills": ["period_end", "bill_number"],
    "money_transactions": ["kind", "transaction_time", "transaction_number"],
    "room_services": ["rental_number", "service_number"],
    "inventory_entries": ["entry_type", "branch_number", "entry_time", "entry_number"],
    "inspections": ["rental_number", "inspection_number"],
    "meter_records": ["record_number"],
    "utility_charges": ["recorded_day", "request_number"],
    "latest_readings": ["branch_number", "room_number"],
    "bill_line_employees": ["bill_number", "line_number"],
    "rejected_requests": ["kind", "request_number"],
    JOURNAL_TABLE: ["kind", "request_number"],
}

# For each table partitioned by month, the time column that time-range queries filter on.
MONTH_PARTITION_SOURCES = {
    "rentals": "end_time",
    "bills": "period_end",
    "money_transactions": "transaction_time",
}
PARTITIONS = {
    name: month_partitioning(time_col)
    for name, time_col in MONTH_PARTITION_SOURCES.items()
}
PARTITIONS |= {name: partition_by for name, (*_, partition_by) in UPSERT_TABLES.items()}


def table_clustering(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Publish the tables clustered by their filter columns and return their row counts.

    Time-range reports can then prune monthly partitions, merges rewrite only the affected months, and Parquet
    statistics enable data skipping for other filters. The directories accumulated by appends are also compacted.
    The request log is left in place because the desk keeps appending to it.
    """
    db = Database.open(spark, source)
    release = Release(spark, target, db, "table_clustering")
    checkpoint = ReleaseCheckpoint(release, db, orders=SORT_ORDERS)
    table_names = [name for name in SORT_ORDERS if name in db]

    def write_table(name: str) -> StoredTable:
        # The journal files contain columns that the table does not expose but later runs need.
        df = (
            release.tables[name].read_as_written(spark)
            if name == JOURNAL_TABLE
            else db[name]
        )
        stored_table = release.write_split(
            name, df, PARTITIONS.get(name, {}), SORT_ORDERS[name]
        )
        return (
            StoredTable(JOB_SCHEMAS[JOURNAL_TABLE], stored_table.paths)
            if name == JOURNAL_TABLE
            else stored_table
        )

    stored_tables = run_concurrently(
        spark,
        lambda name: checkpoint.once(name, lambda: write_table(name)),
        table_names,
    )
    release.tables.update(zip(table_names, stored_tables))
    published_db = release.publish()
    return row_counts({name: published_db[name] for name in table_names}, "table_name")
