"""Running sums over an ordered table that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardioscope.session import materialize


def running_sums(rows: DataFrame, groups: list[str], order: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_upto``: the sum over the group's rows up to and including each row in ``order``.

    The rows are written once, cut into ranges of ``order``.  A running sum is the
    sum of the group's earlier ranges plus that inside the own range, so the
    number of tasks follows the data.  ``order`` is unique within a group.
    """
    ranged = materialize(rows.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*groups, "_range").agg(*(F.sum(c).alias(c) for c in columns)).select(
        *groups, "_range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in columns))
    inside = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in columns})
            .join(starts, [*groups, "_range"])
            .withColumns({f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}_before") for c in columns})
            .drop("_range", *(f"_{c}_before" for c in columns)))
