"""Table profiling statistics, used to check a copy for data loss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.operators.frames import union_by_name, pad_missing_groups


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the `row_count` of each table, with the table name in column `name_col`."""
    rows = union_by_name(
        df.select(F.lit(name).alias(name_col), F.lit(1).alias("row"))
        for name, df in tables.items()
    )
    return (
        pad_missing_groups(rows, name_col, tables)
        .groupBy(name_col)
        .agg(F.count("row").alias("row_count"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total characters for string columns.

    All cells are counted by column and value in one shuffle. Using several `count_distinct` calls in one aggregation
    would instead duplicate every row, at full width, once per column.
    """
    column_metadata, cell_dfs = [], []
    for table, df in tables.items():
        string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
        exploded = df.select(F.posexplode(string_values).alias("position", "value"))
        cell_dfs.append(
            exploded.select(
                (F.col("position") + len(column_metadata)).alias("column_id"), "value"
            )
        )
        column_metadata += [
            (table, name, dtype == "string") for name, dtype in df.dtypes
        ]
    table_name, column_name, is_string = (
        F.get(F.lit(list(values)), "column_id") for values in zip(*column_metadata)
    )
    count = F.col("count")
    return (
        pad_missing_groups(
            union_by_name(cell_dfs).groupBy("column_id", "value").count(),
            "column_id",
            range(len(column_metadata)),
        )
        .groupBy("column_id")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("value").isNull(), count))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.when(is_string, F.zeroifnull(F.sum(F.length("value") * count))).alias(
                "char_count"
            ),
        )
        .drop("column_id")
    )
