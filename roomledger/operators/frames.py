"""DataFrame helpers for unions, aggregations and window functions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.lists import join_sorted

LIST_CHUNK_BITS = 16
ROW_ID = "_row_id"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `ROW_ID`, which is unique even for duplicate rows. Write the result before use, as only then is it stable."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def pad_missing_groups(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Add an otherwise null row per value, so that grouping by the column also includes the empty groups."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return union_by_name([df, placeholders])


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table that may have hot keys.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. A plain
    `groupBy(keys)` would propagate its partitioning to the join and prevent that; grouping by the keys
    packed in a struct doesn't.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def salted_null_join_condition(
    df: DataFrame, column: str, other: Column, unique_column: str
) -> Column:
    """Build the join condition `column == other` for an outer join in which many join keys may be null.

    Null keys would all be shuffled to one task. They are salted with a hash of `unique_column`, and still never match.
    """
    salted_key = F.coalesce(
        column, F.hash(unique_column).cast(df.schema[column].dataType)
    )
    return (salted_key == other) & F.col(column).isNotNull()


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `ranking` column.

    Spark also applies the limit before the shuffle, so a hot group shuffles only `n` rows per input partition.
    """
    ranking = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ranking", ranking).filter(F.col("ranking") <= n)


def rank_by_count(df: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Add `rank_column` as 1 plus the number of rows with a larger non-null `count_column`, so ties share a rank.

    Only the histogram is ranked: counts that sum to n have fewer than 2 * sqrt(n) distinct values.
    """
    histogram = df.groupBy(count_column).agg(F.count("*").alias("_rows"))
    preceding_window = Window.orderBy(F.desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        count_column,
        (F.zeroifnull(F.sum("_rows").over(preceding_window)) + 1).alias(rank_column),
    )
    return df.join(ranks, count_column, "left")


def build_list_chunks(
    df: DataFrame, key: str, number_column: str, *aggregates: Column
) -> DataFrame:
    """Partially aggregate each key's distinct numbers as "1;5;7"; group by the key again with `concat_list_chunks`.

    Numbers are bucketed into bounded ranges, each of which is deduplicated, sorted and formatted separately, so the
    final aggregation only concatenates strings. Each chunk has its own `number_count` and `aggregates`.
    """
    distinct_numbers = F.collect_set(number_column)
    return df.groupBy(
        key, F.shiftright(number_column, LIST_CHUNK_BITS).alias("_run")
    ).agg(
        join_sorted(distinct_numbers).alias("_text"),
        F.size(distinct_numbers).alias("number_count"),
        *aggregates
    )


def concat_list_chunks() -> Column:
    """Return an aggregate expression that concatenates the chunks from `build_list_chunks` in order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("_run", "_text")))["_text"], ";"
    )
