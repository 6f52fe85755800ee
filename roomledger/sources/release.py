"""Publish multiple tables atomically.

Data is staged in new directories that readers can't see. Publishing then commits one versioned manifest, which lists
the directories of every table. Nothing is overwritten, so a failed run leaves the previous release intact,
and unchanged directories are referenced by the new manifest rather than copied.
"""

import logging
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.frames import union_by_name, top_n_per_group
from roomledger.session import run_concurrently
from roomledger.sources.constraints import Constraint, ConstraintError
from roomledger.sources.database import (
    EXPORTED_CONSTRAINTS_FILE,
    EXPORTED_SCHEMAS_FILE,
    MANIFEST_DIR,
    UNPARTITIONED,
    Database,
    DirPath,
    Source,
    StoredTable,
)
from roomledger.sources.files import Location, new_scratch_path
from roomledger.sources.gate import ConstraintValidator
from roomledger.sources.schemas import JOURNAL_TABLE, UPSERT_TABLES

log = logging.getLogger(__name__)

TableTransform = Callable[[DataFrame], DataFrame]


class Release:
    """A transaction that builds the next version of a target directory from the tables of `base`.

    Without a target, a new directory under `spark.checkpoint.dir` is used. A `job` may replace its own earlier output,
    but `FileExistsError` is raised if the release would discard another job's changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: DirPath | None,
        base: Database | None = None,
        job: str = "unnamed",
    ):
        base = base or Database(spark)
        self.spark = spark
        self.folder = Location(spark, target or new_scratch_path(spark, "release"))
        previous = (
            base
            if base.folder == str(self.folder)
            else Database.open(spark, str(self.folder))
        )
        self.jobs = sorted({job, *previous.jobs})
        builds_on_previous = (
            base is previous or base.lineage.get(str(self.folder)) == previous.version
        )
        if self.jobs != [job] and not builds_on_previous:
            raise FileExistsError(
                f"{self.folder} holds changes that the source lacks ({'; '.join(previous.jobs)}). "
                "Take it as the source, or choose another target"
            )
        self.version = 1 + max(base.version, previous.version)
        self.lineage = base.lineage | {str(self.folder): self.version}
        self.tables = dict(base.stored)
        self.serials = dict(base.serials)
        self._gate = ConstraintValidator(base)
        self._lock = threading.Lock()
        for name, df in base.frames.items():
            self.replace(name, df)

    @property
    def constraints(self) -> Mapping[str, Constraint]:
        return self._gate.constraints

    def enforce(self, *constraints: Constraint) -> None:
        """Enforce constraints on this release and all derived from it. Call before writing to avoid extra scans."""
        self._gate.constraints |= {
            constraint.name: constraint for constraint in constraints
        }

    def lift(self, *names: str) -> None:
        for name in names:
            del self._gate.constraints[name]

    def violations(self) -> dict[str, int]:
        """Return the number of invalid records for each constraint that currently blocks publishing."""
        return self._gate.violations(self.tables)

    def new_path(self, name: str) -> str:
        return f"{self.folder}/{name}/v{self.version}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame) -> StoredTable:
        """Stage `df` in a new directory using the table's partitioning, without adding it to the table."""
        if name in UPSERT_TABLES:
            return self.write_split(name, df, UPSERT_TABLES[name][-1])
        partition_by = (
            self.tables[name].partitioning(self.spark) if name in self.tables else {}
        )
        # An externally written table may be partitioned by a column that isn't in its schema.
        valid_partition_by = {
            column: expr
            for column, expr in partition_by.items()
            if expr != column or column in df.columns
        }
        return self.write_split(name, df, valid_partition_by)

    def write_split(
        self,
        name: str,
        df: DataFrame,
        partition_by: Mapping[str, str],
        order: Sequence[str] = (),
    ) -> StoredTable:
        """Like `write`, but with explicit partition columns and an optional sort order within each partition."""
        path = self.new_path(name)
        output_df = df.withColumns(
            {column: F.expr(expr) for column, expr in partition_by.items()}
        )
        if order:
            output_df = output_df.repartitionByRange(
                *partition_by, *order
            ).sortWithinPartitions(*partition_by, *order)
        elif partition_by:
            output_df = output_df.hint("rebalance", *partition_by)
        self._gate.watch(
            name,
            path,
            output_df,
            lambda observed_df: observed_df.write.partitionBy(*partition_by).parquet(
                path
            ),
        )
        return StoredTable(
            df.schema.toDDL(),
            [path],
            [path] if partition_by else [],
            dict(partition_by),
        )

    def write_partitions(
        self, name: str, df: DataFrame, column: str
    ) -> dict[str, list[str]]:
        """Like `write`, but partitioned by a low-cardinality column. Returns the paths keyed by partition value."""
        path = self.new_path(name)
        df.write.partitionBy(column).parquet(path)
        return {
            directory.rpartition("=")[2]: [directory]
            for directory in Location(self.spark, path).partitions()
        }

    def attach(self, name: str, staged: StoredTable) -> None:
        """Add staged data to a table. An existing table keeps its schema."""
        with self._lock:
            table = self.tables.get(name, StoredTable(staged.schema))
            paths_and_roots = table.paths + staged.paths, table.roots + staged.roots
            self.tables[name] = StoredTable(
                table.schema, *paths_and_roots, table.split_by or staged.split_by
            )

    def append(self, name: str, df: DataFrame) -> None:
        self.attach(name, self.write(name, df))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the data read back from storage."""
        self.tables[name] = self.write(name, df)
        return self.tables[name].read(self.spark)

    def rewrite(self, name: str, keys: DataFrame, change: TableTransform) -> None:
        """Apply `change` to the partitions that contain any of `keys`, or to the whole table if it is unpartitioned."""
        table = self.tables[name]
        partitions = table.partitions(self.spark)
        partition_names = set(partitions.values())
        if len(partition_names) <= 1:
            return self._swap(
                name, partitions, () if keys.isEmpty() else partition_names, change
            )
        matched_df = table.read(self.spark, "_metadata.file_path").join(
            keys.distinct(), keys.columns, "left_semi"
        )
        matched_dirs = (
            matched_df.select(F.regexp_replace("file_path", "/[^/]*$", ""))
            .distinct()
            .collect()
        )
        affected = {
            segment
            for (directory,) in matched_dirs
            for segment in unquote(directory).split("/")
        }
        return self._swap(
            name, partitions, affected and affected | {UNPARTITIONED}, change
        )

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows, one per key, into a table in `schemas.UPSERT_TABLES`. Only affected partitions are rewritten."""
        if name not in self.tables:
            return self.append(name, df)
        keys, order, partition_by = UPSERT_TABLES[name]

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            combined_df = union_by_name(
                [existing_df, df.withColumn("_is_new", F.lit(True))]
            )
            return top_n_per_group(
                combined_df, keys, [*map(F.desc, order), F.desc("_is_new")], 1
            ).select(existing_df.columns)

        ((column, expr),) = partition_by.items()
        affected = {
            f"{column}={value}" for (value,) in df.selectExpr(expr).distinct().collect()
        }
        return self._swap(
            name,
            self.tables[name].partitions(self.spark),
            affected and affected | {UNPARTITIONED},
            merge_latest,
        )

    def _swap(
        self,
        name: str,
        partitions: Mapping[str, str],
        affected: Collection[str],
        change: TableTransform,
    ) -> None:
        table = self.tables[name]
        df = change(
            table.only(
                path for path in partitions if partitions[path] in affected
            ).read(self.spark)
        )
        if affected or not df.isEmpty():
            staged = self.write(name, df)
            self.tables[name] = table.only(
                path for path in partitions if partitions[path] not in affected
            )
            self.attach(name, staged)

    def publish(self) -> Database:
        """Commit all changes atomically.

        Raises `ConstraintError` if a constraint is violated, and `FileExistsError` if a concurrent run published first.
        """
        if violations := self.violations():
            raise ConstraintError(violations)
        metadata = {
            "version": self.version,
            "jobs": self.jobs,
            "lineage": self.lineage,
            "serials": self.serials,
        }
        tables = {name: vars(table) for name, table in sorted(self.tables.items())}
        manifest = metadata | {
            "tables": tables,
            "constraints": _serialize_constraints(self.constraints),
        }
        (self.folder / f"{MANIFEST_DIR}/{self.version:010d}.json").create_json(manifest)
        log.info("published release %d of %s", self.version, self.folder)
        return Database(
            self.spark,
            self.tables,
            folder=str(self.folder),
            constraints=dict(self.constraints),
            **metadata,
        )


def _serialize_constraints(constraints: Mapping[str, Constraint]) -> dict[str, dict]:
    return {name: constraint.to_json() for name, constraint in constraints.items()}


def export_tables(spark: SparkSession, source: Source, target: DirPath) -> None:
    """Copy every table to `<target>/<table>.parquet`, for tools that don't read manifests.

    The export is self-contained, and jobs can use it as a source just like the original.
    """
    db = Database.open(spark, source)
    names = sorted(db.stored.keys() | db.frames.keys())

    def copy_table(name: str) -> None:
        df = (
            db.stored[name].read_as_written(spark)
            if name == JOURNAL_TABLE and name in db.stored
            else db[name]
        )
        df.write.parquet(f"{target}/{name}.parquet")

    run_concurrently(spark, copy_table, names)
    (Location(spark, target) / EXPORTED_SCHEMAS_FILE).create_json(
        {name: db[name].schema.toDDL() for name in names}
    )
    (Location(spark, target) / EXPORTED_CONSTRAINTS_FILE).create_json(
        _serialize_constraints(db.constraints)
    )
