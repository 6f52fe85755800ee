"""Deterministic, exact-size random sampling without sorting or shuffling the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BITS = 12
FINAL_BUCKET_ROWS = 100_000


def exact_sample_predicate(
    rows: DataFrame, key: str, percent: int, seed: int
) -> Column:
    """Return a predicate that selects exactly `percent`% of the rows, rounded up.

    `key` must be a unique, non-null bigint. xxhash64 is a permutation of the 64-bit integers, so each row gets
    a distinct hash, and the sample is all rows with a hash up to a threshold. Successive 4,096-bucket histograms
    narrow down the threshold (two passes for a trillion rows) until few enough candidates remain to sort.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    key_hash = F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("long"))
    candidates = rows.select(key_hash.alias("lot"))
    remaining = None
    shift = 64
    while True:
        shift = max(shift - HISTOGRAM_BITS, 0)
        histogram = sorted(
            candidates.groupBy(F.shiftright("lot", shift)).count().collect()
        )
        if remaining is None:
            remaining = (
                sum(bucket_size for _, bucket_size in histogram) * percent + 99
            ) // 100
            if remaining == 0:
                return F.lit(False)
        for bucket, bucket_size in histogram:
            if remaining <= bucket_size:
                candidates = candidates.filter(F.shiftright("lot", shift) == bucket)
                break
            remaining -= bucket_size
        if bucket_size <= FINAL_BUCKET_ROWS or shift == 0:
            return (
                key_hash
                <= candidates.orderBy("lot")
                .limit(remaining)
                .agg(F.max("lot"))
                .first()[0]
            )
