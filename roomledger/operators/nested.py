"""Read and update nested fields by dotted path (e.g. "damages.maintenance.category"), traversing any arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

FieldAccessor = Callable[[str], Column]


def get_nested_type(schema: StructType, path: str) -> DataType:
    data_type = schema
    for name in path.split("."):
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise KeyError(f"there is no column {path}")
        data_type = data_type[name].dataType
    return data_type


def count_nested_values(
    schema: StructType, path: str, predicate: Callable[[Column], Column]
) -> Column:
    """Count each row's values at `path` that satisfy `predicate`. A null parent struct or array counts as 0."""

    def count_matches(
        value: Column, data_type: DataType, names: Sequence[str]
    ) -> Column:
        if not names:
            return F.when(predicate(value), 1).otherwise(0)
        if isinstance(data_type, ArrayType):
            nested_count = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + count_matches(x, data_type.elementType, names),
            )
        else:
            nested_count = count_matches(
                value[names[0]], data_type[names[0]].dataType, names[1:]
            )
        return F.when(value.isNull(), 0).otherwise(nested_count)

    column, *subpath = path.split(".")
    return count_matches(F.col(column), schema[column].dataType, subpath)


def get_nested_values(schema: StructType, path: str) -> Column:
    """Return each row's non-null values at `path` as a flat array. An array-typed field contributes its elements."""

    def collect_values(
        value: Column, data_type: DataType, names: Sequence[str]
    ) -> Column:
        if isinstance(data_type, ArrayType):
            nested_values = F.flatten(
                F.transform(
                    value, lambda x: collect_values(x, data_type.elementType, names)
                )
            )
        else:
            nested_values = (
                collect_values(value[names[0]], data_type[names[0]].dataType, names[1:])
                if names
                else F.array(value)
            )
        return F.when(value.isNull(), F.array()).otherwise(nested_values)

    column, *subpath = path.split(".")
    return collect_values(F.col(column), schema[column].dataType, subpath)


def set_nested_field(
    df: DataFrame, path: str, value: Callable[[FieldAccessor], Column]
) -> DataFrame:
    """Add or replace the field at `path` in every record. `value` receives an accessor for its sibling fields."""
    parent_path, _, name = path.rpartition(".")

    def set_field(record: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(record, lambda x: set_field(x, data_type.elementType))
        return record.withField(name, value(record.getField))

    if not parent_path:
        return df.withColumn(name, value(F.col))
    return transform_nested_field(
        df,
        parent_path,
        lambda records: set_field(records, get_nested_type(df.schema, parent_path)),
    )


def transform_nested_field(
    df: DataFrame, path: str, change: Callable[[Column], Column]
) -> DataFrame:
    """Replace every value at `path` with `change(value)`, leaving all other fields unchanged."""

    def rebuild(value: Column, data_type: DataType, names: Sequence[str]) -> Column:
        if not names:
            return change(value)
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda x: rebuild(x, data_type.elementType, names)
            )
        return value.withField(
            names[0], rebuild(value[names[0]], data_type[names[0]].dataType, names[1:])
        )

    column, *subpath = path.split(".")
    return df.withColumn(
        column, rebuild(F.col(column), df.schema[column].dataType, subpath)
    )
