"""Shared helpers that rules use to validate requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.frames import salted_null_join_condition, union_by_name

# A record's `since` is the number of the request that created it. These sentinels sort before and after all requests.
BEFORE_LOG, AFTER_LOG = -(2**63), 2**63 - 1


def missing(column: str) -> Column:
    return F.col(column).isNull()


def accepted(requests: DataFrame) -> DataFrame:
    return requests.filter(missing("reject"))


def join_lookup(
    requests: DataFrame,
    struct_name: str,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    fields: Sequence[Column | str] = (),
) -> DataFrame:
    """Left join each request's referenced record as the struct `struct_name`, null unless it predates the request.

    `on` lists the columns of the record's unique key, or maps them to the request's columns.
    """
    keys = on if isinstance(on, Mapping) else {key: key for key in on}
    struct_df = lookup_df.select(F.struct("since", *keys, *fields).alias(struct_name))
    key_conditions = [
        salted_null_join_condition(
            requests, column, F.col(struct_name)[field], "request_number"
        )
        for field, column in keys.items()
    ]
    return requests.join(
        struct_df,
        [*key_conditions, F.col(f"{struct_name}.since") < F.col("request_number")],
        "left",
    )


def set_reject_reason(requests: DataFrame, **reasons: Column) -> DataFrame:
    """Set `reject` to the first reason whose condition is true, unless already set. Drops `_`-prefixed columns."""
    columns = requests.columns
    existing_reason = [F.col("reject")] if "reject" in columns else []
    reject_reason = F.coalesce(
        *existing_reason,
        *(F.when(condition, reason) for reason, condition in reasons.items()),
    )
    return requests.withColumn("reject", reject_reason).drop(
        *(name for name in columns if name.startswith("_"))
    )


def reject_duplicates(
    validated_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], reason: str
) -> DataFrame:
    """Reject requests whose key matches an existing record or an earlier accepted request. Nulls compare as equal."""
    all_keys_df = union_by_name(
        [
            accepted(validated_df).select(*keys, "request_number"),
            existing_df.select(*keys, F.lit(BEFORE_LOG).alias("request_number")),
        ]
    )
    first_requests_df = (
        all_keys_df.groupBy(*keys)
        .agg(F.min("request_number").alias("request_number"))
        .filter(F.col("request_number") > BEFORE_LOG)
        .select("request_number", F.lit(True).alias("_first"))
    )
    return set_reject_reason(
        validated_df.join(first_requests_df, "request_number", "left"),
        **{reason: missing("_first")},
    )


def select_results(processed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select a job's output: `request_number`, `reject` and the given columns, which are null for rejected requests."""
    result_struct = F.when(missing("reject"), F.struct(*columns)).alias("made")
    return processed_df.select("request_number", "reject", result_struct).select(
        "request_number", "reject", "made.*"
    )
