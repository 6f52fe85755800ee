"""Helpers for small metadata files and scratch directories on any file system that Spark supports."""

import json
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def partitions(self) -> list[str]:
        """Return the paths of the `column=value` partition directories directly under this one."""
        statuses = self._fs.globStatus((self / "*=*")._path) or []
        return [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]

    def partition_columns(self) -> list[str]:
        """Return this directory's partition columns, outermost first."""
        partition_dir = (self / "*=*").last_match()
        if (
            partition_dir is None
            or not self._fs.getFileStatus(partition_dir._path).isDirectory()
        ):
            return []
        return [
            partition_dir._path.getName().partition("=")[0],
            *partition_dir.partition_columns(),
        ]

    def last_match(self) -> "Location | None":
        """Treat this path as a glob and return the last match in sort order. The others aren't fetched from the JVM."""
        matches = self._fs.globStatus(self._path)
        return Location(self.spark, matches[-1].getPath()) if matches else None

    def stamp(self) -> str:
        """Return a fingerprint that changes when the file or directory is rewritten."""
        if not self.exists():
            return f"{self} absent"
        size = self._fs.getContentSummary(self._path).getLength()
        return (
            f"{self} {size} {self._fs.getFileStatus(self._path).getModificationTime()}"
        )

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Create a JSON file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self} was written by another run")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session gets one made for it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='roomledger-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Scratch(Location):
    """A temporary directory under the checkpoint directory that stores one run's intermediate results as Parquet.

    Materialised results survive executor loss, truncate the lineage and give the planner accurate sizes for joins.
    The directory is deleted when the `with` block exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
