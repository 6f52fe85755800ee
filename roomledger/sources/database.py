"""Read a consistent snapshot of the hotel chain's tables."""

import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.operators.frames import union_by_name
from roomledger.sources.constraints import Constraint
from roomledger.sources.files import Location
from roomledger.sources.schemas import (
    CHILD_LIST_PARENTS,
    INPUT_SCHEMAS,
    JOB_SCHEMAS,
    PRIMARY_KEYS,
    MONTH_COLUMN,
    month_partitioning,
)

MANIFEST_DIR = "_releases"
EXPORTED_SCHEMAS_FILE = "_schemas.json"
EXPORTED_CONSTRAINTS_FILE = "_constraints.json"
UNPARTITIONED = ""

DirPath = str | os.PathLike
Source = Union[DirPath, "Database", Mapping[str, DataFrame]]


def is_subpath(path: str, parent_dir: str) -> bool:
    return f"{path}/".startswith(f"{parent_dir}/")


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the Parquet directories that hold its data.

    `roots` are the base directories that may be partitioned; a path may be a root or one of its partitions. `split_by`
    maps each partition column to its SQL expression. Partition columns need not be part of the table schema.
    """

    schema: str
    paths: list[str] = field(default_factory=list)
    roots: list[str] = field(default_factory=list)
    split_by: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *metadata_columns: str) -> DataFrame:
        schema = StructType.fromDDL(self.schema).toNullable()
        if not self.paths:
            # limit(0) lets Catalyst detect the empty relation and optimise away joins and unions with it.
            return spark.range(0).to(schema).limit(0)
        paths_by_root = defaultdict(list)
        for path in self.paths:
            paths_by_root[
                next((root for root in self.roots if is_subpath(path, root)), None)
            ].append(path)

        def read_paths(root: str | None, paths: list[str]) -> DataFrame:
            options = {"basePath": root} if root and paths != [root] else {}
            return (
                spark.read.schema(schema)
                .options(**options)
                .parquet(*paths)
                .select(*schema.names, *metadata_columns)
            )

        return union_by_name(
            read_paths(root, paths) for root, paths in paths_by_root.items()
        )

    def read_as_written(self, spark: SparkSession) -> DataFrame:
        """Read an unpartitioned table with schema merging, including columns missing from its declared schema."""
        return spark.read.parquet(*self.paths, mergeSchema=True)

    def partitioning(self, spark: SparkSession) -> dict[str, str]:
        """Return `split_by`, or infer the partitioning from the directory layout of an externally written table."""
        if self.split_by or not self.roots:
            return self.split_by
        return {
            column: column
            for column in Location(spark, self.roots[0]).partition_columns()
        }

    def partitions(self, spark: SparkSession) -> dict[str, str]:
        """Map the path of each top-level partition to its name, such as "year_month=201901"."""
        names_by_path = {}
        for path in self.paths:
            partition_dirs = (
                Location(spark, path).partitions() if path in self.roots else []
            )
            for directory in partition_dirs or [path]:
                root, _, name = directory.rpartition("/")
                names_by_path[directory] = name if root in self.roots else UNPARTITIONED
        return names_by_path

    def widened(self, column: str) -> "StoredTable":
        return replace(self, schema=f"{self.schema}, {column}")

    def only(self, paths: Iterable[str]) -> "StoredTable":
        paths = list(paths)
        return replace(
            self,
            paths=paths,
            roots=[
                root for root in self.roots if any(is_subpath(p, root) for p in paths)
            ],
        )


def _constraints(specs: Mapping[str, dict]) -> dict[str, Constraint]:
    return {name: Constraint.from_json(spec) for name, spec in specs.items()}


@dataclass
class Database:
    """A snapshot of tables, accessed by name: `db["rentals"]`. Later releases don't affect an open snapshot.

    A published snapshot also records the `jobs` that modified it in this directory, the version of each directory in
    its `lineage`, the last sequence numbers assigned (`serials`), and the `constraints` its rows are known to satisfy.
    """

    spark: SparkSession
    stored: dict[str, StoredTable] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)
    folder: str | None = None
    version: int = 0
    jobs: list[str] = field(default_factory=list)
    lineage: dict[str, int] = field(default_factory=dict)
    serials: dict[str, int] = field(default_factory=dict)
    constraints: dict[str, Constraint] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> "Database":
        """Open a published directory, a directory of `<table>.parquet` datasets, or DataFrames keyed by table name."""
        if isinstance(source, Database):
            return source
        if isinstance(source, Mapping):
            return cls(spark, frames=dict(source))
        root = Location(spark, source)
        entries = root.names()
        if MANIFEST_DIR in entries and (
            latest_manifest_path := (root / f"{MANIFEST_DIR}/*.json").last_match()
        ):
            manifest = latest_manifest_path.read_json()
            stored_tables = {
                name: StoredTable(**table)
                for name, table in manifest.pop("tables").items()
            }
            constraints = _constraints(manifest.pop("constraints", {}))
            return cls(
                spark,
                stored_tables,
                folder=str(root),
                constraints=constraints,
                **manifest,
            )
        exported_schemas = (
            (root / EXPORTED_SCHEMAS_FILE).read_json()
            if EXPORTED_SCHEMAS_FILE in entries
            else {}
        )
        stored_tables = {
            name: StoredTable(
                " ".join(schema.split()),
                [f"{root}/{name}.parquet"],
                [f"{root}/{name}.parquet"],
            )
            for name, schema in (INPUT_SCHEMAS | JOB_SCHEMAS | exported_schemas).items()
            if f"{name}.parquet" in entries
        }
        constraint_specs = (
            (root / EXPORTED_CONSTRAINTS_FILE).read_json()
            if EXPORTED_CONSTRAINTS_FILE in entries
            else {}
        )
        return cls(
            spark,
            stored_tables,
            folder=str(root),
            constraints=_constraints(constraint_specs),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.stored or name in self.frames

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if name not in self.stored and name not in JOB_SCHEMAS:
            raise KeyError(f"{self.folder or 'the database'} has no table {name}")
        if name not in self._opened:
            self._opened[name] = (
                self.stored.get(name) or StoredTable(JOB_SCHEMAS[name])
            ).read(self.spark)
        return self._opened[name]

    def around(
        self,
        name: str,
        column: str,
        start_date: date | None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return a superset of the rows whose `column` is in a date range, pruning its month partitions if it has any.

        Spark doesn't skip any Parquet data for a filter on a TIMESTAMP_NTZ column alone.
        """
        table = self.stored.get(name)
        if (
            name in self.frames
            or table is None
            or table.split_by != month_partitioning(column)
        ):
            return self[name]
        month_bounds = (
            day.year * 100 + day.month
            for day in (start_date or date.min, end_date or date.max)
        )
        df = table.widened(f"{MONTH_COLUMN} int").read(self.spark)
        return df.filter(
            F.col(MONTH_COLUMN).isNull() | F.col(MONTH_COLUMN).between(*month_bounds)
        ).drop(MONTH_COLUMN)

    def children(self, name: str, *parent_columns: str) -> DataFrame:
        """Explode a child array, such as "rooms", into one row per element, with the parent's primary key first."""
        parent_table = CHILD_LIST_PARENTS[name]
        return self[parent_table].select(
            PRIMARY_KEYS[parent_table], *parent_columns, F.inline(name)
        )
