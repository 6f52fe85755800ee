"""Rewrite a "created before" inequality as an equi-join key, so that any keyed lookup can respect log order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.frames import build_lookup_table, union_by_name
from roomledger.operators.intervals import bit_length, round_down
from roomledger.operators.running import order_by_number, running


def assign_eras(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    position_column: str,
    keep: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Explode rows over an `era` join key: a probe and a record share exactly one era if the record came first.

    Otherwise they share none. Every probe is also in era 0, which is reserved for records that predate
    the log. Eras are the nodes of a Fenwick tree over each key's records, so with n records for its key a
    row is replicated about log2(n) times, where an inequality join would replicate it n times.
    `keep` materializes a DataFrame that is read more than once.
    """
    log = union_by_name(
        [
            probes.withColumn("_records", F.lit(0)),
            records.withColumn("_records", F.lit(1)),
        ]
    )
    counted_log = running(
        log,
        keys,
        order_by_number(position_column),
        {"_seen": (F.sum, F.col("_records"))},
    )
    counted_log = keep(counted_log.withColumn("_seen", F.zeroifnull("_seen")))
    prior_count = F.col("_seen")
    total_count = F.col("_size")

    def explode_eras(max_value: Column, era_fn: Callable[[Column], Column]) -> Column:
        return F.explode(
            F.array_distinct(
                F.transform(F.sequence(F.lit(0), bit_length(max_value)), era_fn)
            )
        )

    probe_eras = counted_log.filter(F.col("_records") == 0).select(
        *probes.columns,
        explode_eras(prior_count, lambda bits: round_down(prior_count, bits)).alias(
            "era"
        )
    )
    counted_records = counted_log.filter(F.col("_records") == 1)
    record_eras = (
        counted_records.join(
            build_lookup_table(counted_records, keys, F.count("*").alias("_size")),
            list(keys),
        )
        .withColumn(
            "era",
            explode_eras(
                total_count, lambda bits: -round_down(-(prior_count + 1), bits)
            ),
        )
        .filter(F.col("era") <= total_count)
        .select(*records.columns, "era")
    )
    return probe_eras, record_eras
