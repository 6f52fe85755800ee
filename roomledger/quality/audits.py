"""Data quality and integrity metrics for the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import lists
from roomledger.functions.labels import ACCOUNTANT, has_role
from roomledger.operators.frames import union_by_name, pad_missing_groups
from roomledger.quality.repairs import (
    PHONE_LIMIT,
    PHONE_OWNER_TABLES,
    repair_inspection_rooms,
)
from roomledger.sources.database import Database, Source
from roomledger.sources.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS, STORED_SCHEMAS
from roomledger.sources.views import ROOM_KEY, WITHDRAWN, tasks

# Parent table -> child tables that reference its primary key through a column of the same name.
REFERENCES = {
    "guests": ["rentals", "bills", "desk_requests"],
    "rentals": ["bills", "room_services", "inspections", "desk_requests"],
    "money_transactions": ["bills"],
    "room_services": ["inventory_entries"],
    "branches": ["inventory_entries", "employees"],
    "employees": ["desk_requests"],
}


def data_quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the metrics that show whether repairs are needed, one row per check and item.

    The checks cover owners over the phone limit, accountants per branch, entries per type, withdrawals per supply,
    paid bills per year, inspections whose room differs from their rental's, and tasks per category.
    """
    db = Database.open(spark, source)

    def aggregate_check(
        check_name: str, df: DataFrame, group_col: str, weight: Column | int = 1
    ) -> DataFrame:
        totals = df.groupBy(group_col).agg(
            F.zeroifnull(F.sum(F.lit(weight))).alias("figure")
        )
        return totals.select(
            F.lit(check_name), F.col(group_col).cast("string"), "figure"
        )

    phone_count = lists.length("phones")
    entries = db["inventory_entries"]
    withdrawals = entries.filter(F.col("entry_type") == WITHDRAWN)
    transaction_years = db["money_transactions"].select(
        "transaction_number", F.year("transaction_time").alias("year")
    )
    paid_bill_counts = (
        db["bills"]
        .groupBy("transaction_number")
        .count()
        .join(transaction_years, "transaction_number")
    )
    inspection_counts = db["inspections"].groupBy("rental_number", *ROOM_KEY).count()
    mismatches = (
        repair_inspection_rooms(inspection_counts, db["rentals"])
        .filter("changed")
        .dropna(subset="branch_number")
    )
    checks = [
        *(
            aggregate_check(
                f"{owner}_phones",
                db[table].filter(phone_count > PHONE_LIMIT),
                f"{owner}_num",
                phone_count,
            )
            for owner, table in PHONE_OWNER_TABLES.items()
        ),
        aggregate_check(
            "accountants", db["employees"].filter(has_role(ACCOUNTANT)), "branch_number"
        ),
        aggregate_check("entry_types", entries, "entry_type"),
        aggregate_check("withdrawn", withdrawals, "supply_number", F.col("quantity")),
        aggregate_check("bill_transactions", paid_bill_counts, "year", F.col("count")),
        aggregate_check("room_mismatch", mismatches, "branch_number", F.col("count")),
        aggregate_check(
            "task_categories", tasks(db["inspections"], "category"), "category"
        ),
    ]
    return union_by_name(check.toDF("check_name", "item", "figure") for check in checks)


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling values of each foreign key, since Parquet doesn't enforce referential integrity.

    A key's occurrences in the parent and child tables are counted in one aggregation. This avoids a join, and a
    skewed value, such as one shared by a third of the rows, is partially aggregated before the shuffle.
    """
    db = Database.open(spark, source)
    requests = (
        db["desk_requests"]
        .select("request_number", "guest_num", "rental_number", "employee_num")
        .distinct()
    )

    def audit_foreign_keys(parent: str, children: list[str]) -> DataFrame:
        key = PRIMARY_KEYS[parent]
        tables = [parent, *children]

        def child_metrics(child: str) -> Column:
            row_count = F.col(child)
            is_dangling = (
                F.col(key).isNotNull() & (F.col(parent) == 0) & (row_count > 0)
            )
            return F.struct(
                F.lit(f"{child}.{key}").alias("link"),
                F.zeroifnull(F.sum(row_count)).alias("child_rows"),
                F.zeroifnull(F.sum(F.when(F.col(key).isNull(), row_count))).alias(
                    "null_rows"
                ),
                F.zeroifnull(F.sum(F.when(is_dangling, row_count))).alias(
                    "dangling_rows"
                ),
                F.count_if(is_dangling).alias("dangling_values"),
            )

        occurrences = union_by_name(
            (requests if table == "desk_requests" else db[table]).select(
                key, F.lit(index).alias("place")
            )
            for index, table in enumerate(tables)
        )
        return (
            occurrences.groupBy(key)
            .agg(
                *(
                    F.count_if(F.col("place") == index).alias(table)
                    for index, table in enumerate(tables)
                )
            )
            .agg(F.array(*map(child_metrics, children)).alias("links"))
            .select(F.inline("links"))
        )

    return union_by_name(
        audit_foreign_keys(parent, children) for parent, children in REFERENCES.items()
    )


def key_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate keys and rows missing a required value in each stored table; all jobs assume there are none."""
    db = Database.open(spark, source)

    def count_by_key(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        null_flags = [
            F.when(F.col(column).isNull(), 1)
            for column in (key, *REQUIRED_COLUMNS.get(name, ()))
        ]
        counts = (
            db[name]
            .groupBy(key)
            .agg(
                F.count("*").alias("rows"),
                F.count(F.coalesce(*null_flags)).alias("gaps"),
            )
        )
        duplicate_count = F.when(F.col(key).isNotNull(), F.col("rows") - 1)
        return counts.select(
            F.lit(name).alias("table_name"),
            "rows",
            duplicate_count.alias("repeats"),
            "gaps",
        )

    metric_aliases = {
        "rows": "row_count",
        "repeats": "repeated_keys",
        "gaps": "incomplete_rows",
    }
    return (
        pad_missing_groups(
            union_by_name(map(count_by_key, STORED_SCHEMAS)),
            "table_name",
            STORED_SCHEMAS,
        )
        .groupBy("table_name")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(name)
                for column, name in metric_aliases.items()
            )
        )
    )
