"""Helpers for the array columns of the stored tables, where a null array is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column | str) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def explode_fields(items: str, *fields: str) -> Column:
    """Explode an array of structs into one row per element. Unlike `inline`, reads only `fields` from Parquet."""
    return F.inline(
        F.arrays_zip(*(F.col(f"{items}.{field}").alias(field) for field in fields))
    )


def join_sorted(items: Column | str, separator: str = ";") -> Column:
    """Join the elements into a string in ascending order. Null if the array is empty."""
    return F.when(
        length(items) > 0,
        F.array_join(F.sort_array(items).cast("array<string>"), separator),
    )


def extend_array(items: Column, new_items: Column) -> Column:
    """Append `new_items` to `items`. If `new_items` is null, return `items` unchanged, even when it is null."""
    return F.coalesce(F.concat(items, new_items), items, new_items)


def patch_array(
    items: Column, key: str, changes: Column, patch: Callable[[Column, Column], Column]
) -> Column:
    """Apply `patch(element, change)` to the elements whose unique field `key` is in the map `changes`.

    Uses `map_zip_with` because it hashes the keys, whereas a per-element lookup would scan the map every time.
    """

    def apply_change(_: Column, element: Column, change: Column) -> Column:
        return F.when(change.isNull(), element).otherwise(patch(element, change))

    patched_by_key = F.map_zip_with(
        F.map_from_arrays(items[key], items), changes, apply_change
    )
    return F.when(changes.isNull(), items).otherwise(
        F.array_compact(F.map_values(patched_by_key))
    )


def distinct_values(items: Column | str) -> Column:
    return F.array_distinct(F.array_compact(items))
