"""Monetary types and aggregates. Amounts stay decimal until the last step, so totals don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

# For intermediate sums. Leaves headroom for further addition, since Spark rounds results that exceed 38 digits.
SUBTOTAL_TYPE = "decimal(34,4)"


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum divided by the count. A decimal `avg` would round to eight places."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def sum_array(amounts: Column | str) -> Column:
    """Sum an array's non-null amounts without exploding it. Null if there are none."""

    def add(acc: Column, amount: Column) -> Column:
        return F.coalesce(acc + amount, acc, amount).cast(TOTAL_TYPE)

    return F.aggregate(amounts, F.lit(None).cast(TOTAL_TYPE), add)
