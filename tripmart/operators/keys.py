"""Dense ordered surrogate keys without a single-task global sort.

``row_number()`` over an unpartitioned window sorts every value in one task.
Here the distinct values are range-partitioned instead: Spark samples the
values and cuts them into contiguous, evenly sized ranges, so even a day or
band holding a third of all values is spread over many tasks. Each range is
sorted locally and numbered in order; a running sum of the range sizes (one
row per range, so its size is bounded by the partition count) gives each
range its offset. The numbered ranges are first stored under the checkpoint
folder, so the sizes and the local positions come from the same stored rows,
whatever the shuffle order and however often a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import materialize


def dense_ordered_key(
    values: DataFrame,
    order_col: str,
    key_col: str,
    num_ranges: int | None = None,
    weight_col: str | None = None,
    key_type: str = "int",
) -> DataFrame:
    """Number the rows of ``values`` 1..N by ascending ``order_col``.

    ``order_col`` must be unique in ``values`` (deduplicate first). Nulls sort
    first and NaN last. The key is a 32-bit int unless ``key_type`` says
    ``long``, and raises on overflow; the result does not depend on how
    ``values`` is partitioned.

    With ``weight_col`` the result also carries ``<weight_col>_before``: the
    sum of the weights of all earlier rows, a running total in key order
    computed range by range in the same way.
    """
    ranged = values.repartitionByRange(num_ranges, order_col) if num_ranges else values.repartitionByRange(order_col)
    numbered = (
        ranged.sortWithinPartitions(order_col)
        .withColumns({"_range": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    )
    numbered = materialize(numbered, f"ranked-{key_col}")
    sums = [F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")]
    if weight_col:
        sums.append(F.sum(weight_col).alias("_w"))
    sizes = numbered.groupBy("_range").agg(*sums)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_w_offset")] if weight_col else []),
    )
    key = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast(key_type).alias(key_col)
    # One row per range: bounded by the partition count, safe to broadcast.
    keyed = numbered.join(F.broadcast(offsets), "_range")
    if not weight_col:
        return keyed.select(*values.columns, key)
    within = Window.partitionBy("_range").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    weight_before = F.col("_w_offset") + F.coalesce(F.sum(weight_col).over(within), F.lit(0))
    return keyed.select(*values.columns, key, weight_before.alias(f"{weight_col}_before"))
