"""Streaming Parquet file sources and the micro-batch runner shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.desk.posting import HEADER_COLUMNS, Rule, open_posting
from roomledger.operators.intervals import bit_length
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.files import Scratch
from roomledger.sources.release import Release
from roomledger.sources.schemas import INPUT_SCHEMAS, JOURNAL_TABLE

# Loads pruned lookup tables for a batch of requests. Each must include every row that the rule might look up.
BatchInputLoader = Callable[[Database, DataFrame], dict[str, DataFrame]]


def key_pushdown_filter(keys: DataFrame) -> Column:
    """Build a range predicate for Parquet pushdown that matches every key in a single-column DataFrame.

    Keys are bucketed into at most 64 ranges by the bit length of their distance from the maximum key, so a single
    very old key doesn't force a scan of all newer rows.
    """
    key = F.col(*keys.columns)
    bucket = bit_length(F.try_subtract(keys.select(F.max(key)).scalar(), key))
    ranges = (
        keys.dropna()
        .withColumn("_age", bucket)
        .groupBy("_age")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (key.between(low, high) for _, low, high in ranges), F.lit(False)
    )


def read_inbox(
    spark: SparkSession, inbox: DirPath, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows of a table, such as "desk_requests", from new files in a directory or its subdirectories."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(inbox))


def start_micro_batches(
    stream: DataFrame,
    name: str,
    target: DirPath,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each non-empty micro-batch.

    `every` is the trigger interval, such as "1 minute". If it is None, the query processes the available data and stops.
    Each batch is materialized first, so that it is computed only once and joins are planned with its actual size.
    """

    def materialize_and_process(batch: DataFrame, _: int) -> None:
        with Scratch(stream.sparkSession) as scratch:
            materialized_df = scratch.write(batch)
            if not materialized_df.isEmpty():
                process_batch(materialized_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialize_and_process)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{target}/_checkpoints/{name}").start()


def start_posting(
    requests: DataFrame,
    name: str,
    rule: Rule,
    load_inputs: BatchInputLoader,
    source: Source,
    target: DirPath,
    every: str | None,
) -> StreamingQuery:
    """Apply a desk rule to each micro-batch, resuming from the target. Missing tables are initialized from the source.

    Requests are deduplicated against the journal rather than streaming state, so duplicates are detected however
    late they arrive.
    """
    spark = requests.sparkSession

    def post_batch(batch: DataFrame) -> None:
        db = Database.open(spark, target)
        frames = load_inputs(db, batch) | {"desk_requests": batch}
        if JOURNAL_TABLE in db:
            frames[JOURNAL_TABLE] = db[JOURNAL_TABLE].filter(
                key_pushdown_filter(batch.select("request_number"))
            )
        with open_posting(
            replace(db, frames=frames), Release(spark, target, db, f"{name} stream")
        ) as posting:
            posting.apply(rule)

    source_db = Database.open(spark, source)
    target_db = Database.open(spark, target)
    if missing_tables := [
        table
        for table in [*source_db.stored, *source_db.frames]
        if table not in target_db
    ]:
        frames = {
            table: df
            for table, df in source_db.frames.items()
            if table in missing_tables
        }
        version = max(source_db.version, target_db.version)
        merged_db = replace(
            target_db,
            stored=source_db.stored | target_db.stored,
            frames=frames,
            version=version,
        )
        release = Release(spark, target, merged_db, f"{name} stream")
        release.enforce(
            *(
                constraint
                for constraint in source_db.constraints.values()
                if constraint.table in missing_tables
            )
        )
        release.publish()
    matching_requests = requests.filter(rule.applies()).select(
        *HEADER_COLUMNS, *rule.arguments
    )
    return start_micro_batches(matching_requests, name, target, post_batch, every)
