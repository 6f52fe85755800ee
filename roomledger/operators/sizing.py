"""Detect hot keys, which have too many rows to process in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 50_000
SAMPLE_FRACTION = 0.001
LISTED_HOT_KEYS = 1_000
MAX_SPLIT_POINTS = 20_000


class HotKeys(NamedTuple):
    """The key hash (`key`), a predicate for hot-key rows (`holds`) and the split point sampling rate (`cut_chance`)."""

    key: Column
    holds: Column
    cut_chance: float


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with too many rows for a single task, or None if there are none.

    Counts are estimated from a sample. If more than `LISTED_HOT_KEYS` keys are hot, all rows are treated as hot.
    """
    key_hash = F.xxhash64(F.lit(0), *keys)
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    hot_key_counts = dict(hot_keys.take(LISTED_HOT_KEYS + 1))
    if not hot_key_counts:
        return None
    within_limit = len(hot_key_counts) <= LISTED_HOT_KEYS
    hot_row_count = (
        sum(hot_key_counts.values()) / SAMPLE_FRACTION if within_limit else rows.count()
    )
    return HotKeys(
        key_hash,
        key_hash.isin(list(hot_key_counts)) if within_limit else F.lit(True),
        min(2 / HOT_KEY_ROWS, MAX_SPLIT_POINTS / hot_row_count),
    )
