"""Global positions and running sums without gathering a table into one task.

An unpartitioned window sorts every row in a single task.  Instead the rows
are range-partitioned on the sort key, and each partition learns from a tiny
per-partition summary how many rows (and how much of a value) come before it.
The range-partitioned rows are checkpointed to the shared checkpoint folder
first, so the summary and the rows see the same partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root


def with_global_order(
    df: DataFrame,
    order: list[Column],
    position: str,
    running_of: str | None = None,
) -> DataFrame:
    """Add 1-based ``position`` in ``order`` and, optionally, ``running_<col>``,
    ``total_<col>`` for a running sum and the grand total of ``running_of``."""
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    value = F.col(running_of) if running_of else F.lit(0.0)
    summary = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_value"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = summary.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_value").over(before), F.lit(0.0)).alias("_value_before"),
        F.sum("_value").over(everything).alias("_value_total"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(offsets), "_part")
    result = joined.withColumn(position, (F.col("_rows_before") + F.row_number().over(within)).cast("int"))
    if running_of:
        result = result.withColumns(
            {
                f"running_{running_of}": F.col("_value_before") + F.sum(value).over(so_far),
                f"total_{running_of}": F.col("_value_total"),
            }
        )
    return result.drop("_part", "_rows_before", "_value_before", "_value_total")
