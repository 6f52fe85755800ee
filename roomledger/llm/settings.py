"""Spark settings that limit the text operators' memory and disk usage. Apply them when creating the session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roomledger.llm.batches import BATCH_BYTES_SETTING, SLICE_BYTES

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TEXT_SETTINGS = {BATCH_BYTES_SETTING: str(SLICE_BYTES), SHUFFLE_CLEANUP_SETTING: "true"}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for actions in the block, unless the session already sets it explicitly."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
