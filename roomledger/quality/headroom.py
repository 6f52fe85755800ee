"""Detect numeric columns that are close to overflowing their type, before values are rejected or lost."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, IntegralType, StructType

from roomledger.operators.frames import union_by_name
from roomledger.operators.nested import get_nested_values
from roomledger.sources.database import Database, Source, StoredTable

HEADROOM_SCHEMA = """
    table_name string, column_name string, column_type string, value_count bigint, least string, greatest string,
    used_share double, narrowest_type string, wider_type string"""

INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
WIDER_INTEGERS = {
    "tinyint": "int",
    "smallint": "int",
    "int": "bigint",
    "bigint": "decimal(38,0)",
}
STANDARD_PRECISIONS = (19, 38)


def column_headroom(
    spark: SparkSession, source: Source, *, crowded_share: float = 0.5
) -> DataFrame:
    """Report how much of its type's range each integer or decimal column uses, including nested fields, in all tables.

    `used_share` is the largest absolute value divided by the type's bound. Once it reaches `crowded_share`,
    `wider_type` suggests a type, if any, that `alter_column` can widen to without rewriting files. `narrowest_type` is
    the smallest type of the same family that `alter_column` would accept. `least` and `greatest` are the exact minimum
    and maximum as strings. All of these are null for a column without values.
    Each table is scanned once, and only one row of partial aggregates per task is shuffled.
    """
    db = Database.open(spark, source)
    reports = [StoredTable(HEADROOM_SCHEMA).read(spark)]
    for table in sorted(db.stored.keys() | db.frames.keys()):
        schema = db[table].schema
        if columns := list(_iter_numeric_columns(schema)):
            stats = (
                _headroom_stats(
                    path, dtype, get_nested_values(schema, path), crowded_share
                )
                for path, dtype in columns
            )
            stats_df = db[table].agg(F.array(*stats).alias("figures"))
            reports.append(
                stats_df.select(F.lit(table).alias("table_name"), F.inline("figures"))
            )
    return union_by_name(reports)


def _iter_numeric_columns(
    dtype: DataType, *path: str
) -> Iterator[tuple[str, DataType]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_numeric_columns(field.dataType, *path, field.name)
    elif isinstance(dtype, ArrayType):
        yield from _iter_numeric_columns(dtype.elementType, *path)
    elif isinstance(dtype, IntegralType | DecimalType):
        yield ".".join(path), dtype


def _headroom_stats(
    path: str, dtype: DataType, values: Column, crowded_share: float
) -> Column:
    """Build the aggregate expression for one column's report row, given the array of its `values` in each row."""
    min_value = F.min(F.array_min(values))
    max_value = F.max(F.array_max(values))
    if isinstance(dtype, DecimalType):
        bound = 10.0 ** (dtype.precision - dtype.scale)
        narrowest_type = _narrowest_decimal(values, dtype.scale)
        wider_type = next(
            (
                f"decimal({precision},{dtype.scale})"
                for precision in STANDARD_PRECISIONS
                if precision > dtype.precision
            ),
            None,
        )
    else:
        bound = 2.0 ** INTEGER_BITS[dtype.simpleString()]
        wider_type = WIDER_INTEGERS[dtype.simpleString()]
        magnitude = F.greatest(F.bitwise_not(min_value), max_value)
        narrowest_type = F.coalesce(
            *(
                F.when(magnitude <= 2**bits - 1, name)
                for name, bits in INTEGER_BITS.items()
            )
        )
    used_share = F.greatest(-min_value.cast("double"), max_value.cast("double")) / bound
    stats = {
        "column_name": F.lit(path),
        "column_type": F.lit(dtype.simpleString()),
        "value_count": F.zeroifnull(F.sum(F.size(values))),
        "least": min_value.cast("string"),
        "greatest": max_value.cast("string"),
        "used_share": used_share,
        "narrowest_type": narrowest_type,
        "wider_type": F.when(
            used_share >= crowded_share, F.lit(wider_type).cast("string")
        ),
    }
    return F.struct(*(stat.alias(name) for name, stat in stats.items()))


def _narrowest_decimal(values: Column, scale: int) -> Column:
    def required_scale(value: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.round(value, places) == value, places)
                for places in range(scale + 1)
            )
        )

    max_scale = F.max(F.array_max(F.transform(values, required_scale)))
    integer_part = F.floor(
        F.greatest(-F.min(F.array_min(values)), F.max(F.array_max(values)))
    )
    integer_digits = F.when(integer_part == 0, 0).otherwise(
        F.length(integer_part.cast("string"))
    )
    return F.when(
        max_scale.isNotNull(),
        F.format_string(
            "decimal(%d,%d)",
            F.greatest(integer_digits + max_scale, F.lit(1)),
            max_scale,
        ),
    )
