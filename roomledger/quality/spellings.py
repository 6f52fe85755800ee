"""Standardize labels that differ only in case or trailing spaces.

The operational database compares these as equal, so they were entered inconsistently. Spark treats them as distinct
unless given a collation: `collate_label` applies one for a single query, and the repair stores one canonical spelling.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.labels import collate_label
from roomledger.operators.frames import union_by_name
from roomledger.operators.nested import transform_nested_field
from roomledger.session import run_concurrently
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release
from roomledger.sources.schemas import PRIMARY_KEYS

SPELLINGS_TABLE = "label_spellings"

# The table and path of each field to repair. A dotted path refers to a field nested in an array.
LABEL_FIELDS = {
    "nationality": ("guests", "nationality"),
    "feedback_status": ("guests", "feedback.status"),
    "province": ("branches", "province"),
    "task_category": ("inspections", "damages.maintenance.category"),
}


def _extract_spellings(db: Database, field: str) -> DataFrame:
    """Return the table's primary key and the `spelling` for each non-null value of the field."""
    table, path = LABEL_FIELDS[field]
    spelling = F.explode(path) if "." in path else F.col(path)
    return (
        db[table]
        .select(PRIMARY_KEYS[table], spelling.alias("spelling"))
        .dropna(subset="spelling")
    )


def choose_canonical_labels(occurrences: DataFrame) -> DataFrame:
    """Count each exact `spelling` per `field`, and add its group's canonical `label` and total count.

    The label is the group's most frequent spelling, with ties broken by code point and trailing spaces trimmed. Exact
    spellings are aggregated first, on the map side, so the collation only compares distinct values.
    """
    spelling_counts = occurrences.groupBy("field", "spelling").agg(
        F.count("*").alias("spelling_count")
    )
    label_window = Window.partitionBy("field", collate_label("spelling"))
    most_frequent = F.min(F.struct(-F.col("spelling_count"), "spelling")).over(
        label_window
    )["spelling"]
    group_count = F.sum("spelling_count").over(label_window).alias("group_count")
    return spelling_counts.select(
        "field",
        "spelling",
        F.rtrim(most_frequent).alias("label"),
        "spelling_count",
        group_count,
    )


def with_canonical_label(
    df: DataFrame, column: str, db: Database, field: str, output_col: str = "label"
) -> DataFrame:
    """Add the published label for each value, ignoring case and trailing spaces; null if there is no match."""
    labels = (
        db[SPELLINGS_TABLE]
        .filter(F.col("field") == field)
        .select(F.col("label").alias("_label"))
        .distinct()
    )
    joined = df.join(
        labels, collate_label(df[column]) == collate_label("_label"), "left"
    )
    return joined.withColumn(output_col, F.col("_label")).drop("_label")


def _standardize_labels(db: Database, table: str, spellings: DataFrame) -> DataFrame:
    """Replace the table's non-canonical spellings with their labels.

    Each affected row is joined to a small map of just its own spellings, so arrays needn't be exploded and regrouped.
    """
    df, key = db[table], PRIMARY_KEYS[table]
    variants = spellings.filter(F.col("spelling") != F.col("label"))
    label_map = F.map_from_entries(F.collect_set(F.struct("spelling", "label"))).alias(
        "_labels"
    )
    for field, path in (
        (field, path)
        for field, (field_table, path) in LABEL_FIELDS.items()
        if field_table == table
    ):
        corrections = _extract_spellings(db, field).join(
            variants.filter(F.col("field") == field), "spelling"
        )
        df = df.join(corrections.groupBy(key).agg(label_map), key, "left")
        df = transform_nested_field(
            df,
            path,
            lambda value: F.coalesce(F.try_element_at("_labels", value), value),
        ).drop("_labels")
    return df


def label_spelling_repair(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Standardize the spelling of nationalities, feedback statuses, provinces and task categories.

    Spellings share a label if they differ only in case or trailing spaces; accents, leading spaces and other whitespace
    are significant. Publishes guests, branches and inspections with no other changes, together with `label_spellings`,
    the mapping from each spelling to its label, which is also returned. Rerunning the repair changes no records.
    """
    db = Database.open(spark, source)
    release = Release(spark, target, db, "label_spelling_repair")
    occurrences = (
        _extract_spellings(db, field).select(F.lit(field).alias("field"), "spelling")
        for field in LABEL_FIELDS
    )
    spellings = release.replace(
        SPELLINGS_TABLE, choose_canonical_labels(union_by_name(occurrences))
    )
    tables = {table for table, _ in LABEL_FIELDS.values()}
    run_concurrently(
        spark,
        lambda table: release.replace(table, _standardize_labels(db, table, spellings)),
        tables,
    )
    release.publish()
    return spellings
