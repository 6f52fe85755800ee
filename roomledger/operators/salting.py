"""Salted lookup joins on skewed integer keys, such as request numbers or fingerprints.

Adaptive query execution detects skew by compressed size, so it can miss hot keys whose rows compress well. This module
uses row counts instead. Each hot key is spread across salt buckets, and its few lookup rows are replicated to each.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators import sizing

# Limits the broadcast size. Any other key has under 1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
MAX_SALTED_KEYS = 20_000


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets per hot key. Affects only the query plan, never the join result."""

    parts: Mapping[int | None, int]

    @classmethod
    def sampled(cls, df: DataFrame, key: Column | str) -> "Salting":
        """Estimate key counts from a sample and assign one salt bucket per `sizing.HOT_KEY_ROWS` rows."""
        key_counts = (
            df.select(key)
            .toDF("key")
            .sample(sizing.SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        num_buckets = F.ceil(
            F.col("count") / (sizing.HOT_KEY_ROWS * sizing.SAMPLE_FRACTION)
        ).alias("parts")
        hot_keys = (
            key_counts.select("key", num_buckets)
            .filter("parts > 1")
            .orderBy(F.desc("parts"))
        )
        return cls(dict(hot_keys.take(MAX_SALTED_KEYS)))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Column | str,
    ) -> DataFrame:
        """Run `df.join(lookup, on, how)`, salting the first join key. `lookup` should have few rows per key.

        The salt is a hash of `spread_by`, so task retries are deterministic.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join can't be salted, as it would show the copies of the lookup"
            )
        if not self.parts:
            return df.join(lookup, list(on), how)
        hot_keys_json = json.dumps(
            [
                {"_hot": key, "_parts": num_buckets}
                for key, num_buckets in self.parts.items()
            ]
        )
        hot_keys = F.inline(
            F.from_json(
                F.lit(hot_keys_json), "array<struct<_hot: bigint, _parts: bigint>>"
            )
        )
        hot_keys = F.broadcast(
            df.sparkSession.range(1, numPartitions=1).select(hot_keys)
        )

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = input_df.join(
                hot_keys, F.col(on[0]).eqNullSafe(F.col("_hot")), "left"
            )
            return with_bucket_counts.withColumn("_salt", salt).drop("_hot", "_parts")

        num_buckets = F.coalesce("_parts", F.lit(1))
        salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
        replicated_lookup = add_salt(
            lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
