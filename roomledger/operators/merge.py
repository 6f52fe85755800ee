"""Merge keyed changes into a table or its nested arrays.

Changes are aggregated to one row per key before the join, so frequently updated records do not cause fan-out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.lists import extend_array, patch_array


def latest(value: str, order: str) -> Column:
    """Return an aggregate expression for the last non-null value by `order`."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias(value)


def _latest_values(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str], order: str
) -> DataFrame:
    return changes.groupBy(*keys).agg(
        F.struct(*(latest(field, order) for field in fields)).alias("_new")
    )


def update_rows(
    table: DataFrame, changes: DataFrame, key: str, fields: Sequence[str], order: str
) -> DataFrame:
    """Update each field to its latest non-null value in `changes`. Changes with unmatched keys are ignored."""
    return (
        table.join(_latest_values(changes, [key], fields, order), key, "left")
        .withColumns({field: F.coalesce(f"_new.{field}", field) for field in fields})
        .select(table.columns)
    )


def patch_children(
    table: DataFrame,
    changes: DataFrame,
    column: str,
    patch_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply `patch_fn(element, change)` to the matching elements of an array column.

    `changes` has one row per element and three columns, in order: parent key, element key and change.
    """
    parent_key, child_key, change_col = changes.columns
    changes_by_parent = changes.groupBy(parent_key).agg(
        F.map_from_entries(F.collect_list(F.struct(child_key, change_col))).alias(
            "_changes"
        )
    )
    return (
        table.join(changes_by_parent, parent_key, "left")
        .withColumn(
            column, patch_array(F.col(column), child_key, F.col("_changes"), patch_fn)
        )
        .select(table.columns)
    )


def update_children(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    path: str,
    fields: Sequence[str],
    order: str,
) -> DataFrame:
    """Update array elements as `update_rows` updates rows. `keys` are the parent key and the element key.

    `path` names the array column, optionally followed by a struct within its elements, e.g. "damages.maintenance".
    """
    column, *subpath = path.split(".")

    def update_element(element: Column, new_values: Column) -> Column:
        record = element
        for name in subpath:
            record = record[name]
        for field in fields:
            element = element.withField(
                ".".join([*subpath, field]),
                F.coalesce(new_values[field], record[field]),
            )
        return element

    return patch_children(
        table, _latest_values(changes, keys, fields, order), column, update_element
    )


def collect_children(
    children: DataFrame, keys: Sequence[str], element: Column, order: str
) -> DataFrame:
    """Collect each parent's elements into a `_more` array sorted by `order`.

    The array is no larger than what the parent row is about to store.
    """
    sorted_elements = F.sort_array(
        F.collect_list(F.struct(order, element.alias("element")))
    )
    return children.groupBy(*keys).agg(sorted_elements["element"].alias("_more"))


def append_children(
    table: DataFrame,
    children: DataFrame,
    key: str,
    column: str,
    element: Column,
    order: str,
) -> DataFrame:
    """Append one `element` per row of `children` to its parent's array column."""
    return (
        table.join(collect_children(children, [key], element, order), key, "left")
        .withColumn(column, extend_array(F.col(column), F.col("_more")))
        .select(table.columns)
    )
