"""Load CSV files into typed Parquet tables. Each load replaces the previous load in the same target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.functions import lists
from roomledger.operators.frames import build_lookup_table, union_by_name
from roomledger.quality.profile import profile_columns
from roomledger.session import run_concurrently
from roomledger.sources.csv_dump import (
    CSV_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    get_dump_schemas,
    read_csv,
)
from roomledger.sources.csv_export import (
    CHILD_TABLES,
    EXPORT_SCHEMAS,
    build_stored_tables,
)
from roomledger.sources.database import Database, DirPath, StoredTable
from roomledger.sources.files import Location
from roomledger.sources.release import Release

BAD_RECORDS_TABLE = "misfit_records"
BAD_RECORDS_SCHEMA = (
    f"misfit_table string, {CORRUPT_RECORD_COLUMN} string, misfit_reason string"
)


def _load_table(
    release: Release,
    name: str,
    records: DataFrame | None,
    schema: StructType,
    **reject_rules: Column,
) -> None:
    """Write a table, quarantining records that are malformed or match any of `reject_rules` in `misfit_records`.

    Each file is parsed only once: valid and rejected records are written to separate partitions in a single pass.
    """
    partition_paths = {}
    if records is not None:
        reject_rules = {
            "malformed": F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        } | reject_rules
        reject_reason = F.coalesce(
            *(
                F.when(condition, rule_name)
                for rule_name, condition in reject_rules.items()
            )
        )
        raw_record = F.coalesce(
            CORRUPT_RECORD_COLUMN, F.to_csv(F.struct(*schema.names), CSV_OPTIONS)
        )
        error_fields = {
            "misfit_table": F.lit(name),
            CORRUPT_RECORD_COLUMN: raw_record,
            "misfit_reason": reject_reason,
        }
        error_cols = (
            F.when(reject_reason.isNotNull(), value).alias(column)
            for column, value in error_fields.items()
        )
        flagged = records.select(
            *schema.names, *error_cols, reject_reason.isNull().alias("fits")
        )
        partition_paths = release.write_partitions(name, flagged, "fits")
    release.attach(name, StoredTable(schema.toDDL(), partition_paths.get("true", [])))
    release.attach(
        BAD_RECORDS_TABLE,
        StoredTable(BAD_RECORDS_SCHEMA, partition_paths.get("false", [])),
    )


def load_dump(
    spark: SparkSession, source: DirPath, target: DirPath | None = None
) -> DataFrame:
    """Load a dump produced by `write_dump` and return column statistics for the loaded tables.

    Empty strings are loaded as null; all other values round-trip unchanged.
    """
    release = Release(spark, target, job="load_dump")
    schemas = get_dump_schemas()

    def load(name: str) -> None:
        _load_table(
            release,
            name,
            read_csv(spark, [f"{source}/{name}"], schemas[name], check_header=True),
            schemas[name],
        )

    run_concurrently(spark, load, schemas)
    published_db = release.publish()
    return profile_columns({name: published_db[name] for name in schemas})


def load_export(
    spark: SparkSession, source: DirPath, target: DirPath | None = None
) -> DataFrame:
    """Migrate the operational database export into the `branches`, `employees` and `catalog_entries` tables.

    Each source table is also published as a typed table, which is empty if its file is missing. Malformed, keyless and
    orphaned records are quarantined in `misfit_records`. `catalog_sources` maps each kind and source number to its
    catalog number. Returns one row per rebuilt record, with values for reconciliation against the source.
    """
    release = Release(spark, target, job="load_export")
    file_names = Location(spark, source).names()
    files_by_table = {
        table: [
            name for name in file_names if name.rpartition("_")[2] == f"{table}.csv"
        ]
        for table in EXPORT_SCHEMAS
    }
    if not any(files_by_table.values()):
        raise FileNotFoundError(f"{source} holds no exported table")
    parent_by_child = {
        child: parent for parent, children in CHILD_TABLES.items() for child in children
    }

    def load(table: str) -> None:
        schema = StructType.fromDDL(EXPORT_SCHEMAS[table])
        records = None
        reject_rules = {}
        if files_by_table[table]:
            records = read_csv(
                spark,
                [f"{source}/{name}" for name in files_by_table[table]],
                schema,
                check_header=False,
            )
        if table in CHILD_TABLES:
            reject_rules["no_key"] = F.isnull(schema.names[0])
        elif files_by_table[table] and table in parent_by_child:
            parents = release.tables[parent_by_child[table]].read(spark)
            parent_keys = build_lookup_table(
                parents, parents.columns[:1], F.count("*").alias("parents")
            )
            records, reject_rules["no_parent"] = records.join(
                parent_keys, parents.columns[0], "left"
            ), F.isnull("parents")
        _load_table(release, table, records, schema, **reject_rules)

    run_concurrently(spark, load, CHILD_TABLES)
    run_concurrently(
        spark, load, [table for table in EXPORT_SCHEMAS if table not in CHILD_TABLES]
    )
    run_concurrently(
        spark,
        lambda table: release.replace(*table),
        build_stored_tables(Database(spark, release.tables)).items(),
    )
    return _rebuild_source_records(release.publish())


def _rebuild_source_records(db: Database) -> DataFrame:
    def summarize_parents(
        kind: str, table: str, label_col: str, children_col: str, roles: Column
    ) -> DataFrame:
        return db[table].select(
            F.lit(kind).alias("kind"),
            db[table][0].alias("source_number"),
            F.col(label_col).alias("label"),
            lists.join_sorted("phones").alias("phones"),
            roles.alias("roles"),
            lists.length(children_col).cast("long").alias("child_count"),
        )

    label = F.when(F.col("kind") == "object_model", F.col("category")).otherwise(
        F.col("entry_name")
    )
    records = [
        summarize_parents("branch", "branches", "branch_name", "rooms", F.lit(None)),
        summarize_parents(
            "employee",
            "employees",
            "last_name",
            "shifts",
            lists.join_sorted("job_roles"),
        ),
        db["catalog_entries"]
        .join(db["catalog_sources"], ["kind", "catalog_number"])
        .withColumn("label", label),
    ]
    reconciliation_cols = [
        "label",
        "phones",
        "roles",
        "child_count",
        "unit_price",
        "return_minutes",
    ]
    return union_by_name(records).select(
        "kind", "source_number", "catalog_number", *reconciliation_cols
    )
