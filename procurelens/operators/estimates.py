"""Approximate statistics and reproducible audit samples over clean POs.

Approximate quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog), so a dominant supplier costs one
small sketch per task rather than a sort of its rows.  The audit sample is
exact in size per supplier without sorting a whole supplier in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.kpis import is_delivered

QUANTILES = [0.5, 0.9, 0.99]


def approx_lead_time_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per supplier (exact count).

    Rank error is at most n / accuracy, well inside one percent of n.
    """
    delivered = rows.where(is_delivered() & F.col("supplier_known"))
    grouped = delivered.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead_time_days", QUANTILES, accuracy).alias("_q"),
    )
    return grouped.select(
        "supplier_id",
        "n",
        F.col("_q")[0].cast("int").alias("p50_lead_time_days"),
        F.col("_q")[1].cast("int").alias("p90_lead_time_days"),
        F.col("_q")[2].cast("int").alias("p99_lead_time_days"),
    )


def approx_distinct_pos(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct po_ids per supplier and order month from the raw feed.

    The estimate never exceeds the exact raw row count of its group.
    """
    month = F.substring(F.col("po_date").cast("string"), 1, 7)
    grouped = raw.groupBy("supplier_id", month.alias("po_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("po_id", sketch_bits)).alias("_estimate"),
    )
    return grouped.select(
        "supplier_id", "po_month", "raw_rows", F.least("_estimate", "raw_rows").cast("long").alias("approx_distinct_pos")
    )


BUCKETS_PER_SUPPLIER = 256


def audit_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of clean POs: max(1, round(f * n)) rows per supplier.

    Each PO gets a pseudo-random key from a hash of its po_id and the seed.  Every
    supplier is split into ``BUCKETS_PER_SUPPLIER`` hash buckets; the
    supplier's quota is spread over its buckets by cumulative rounding (so the
    quotas add up exactly), and each bucket keeps its rows with the smallest
    keys.  No task ever sorts more than one bucket.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    keyed = clean.withColumns(
        {
            "_key": F.xxhash64(F.col("po_id"), F.lit(seed)),
            "_spread": F.xxhash64(F.col("po_id"), F.lit(seed + 1)),
        }
    )
    per_supplier = clean.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "supplier_id",
        "_n",
        F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)).cast("long")).alias("_quota"),
    )
    bucketed = keyed.join(per_supplier, "supplier_id").withColumn(
        "_bucket", F.pmod(F.col("_spread"), F.lit(BUCKETS_PER_SUPPLIER))
    )
    bucket_sizes = bucketed.groupBy("supplier_id", "_bucket", "_n", "_quota").agg(
        F.count(F.lit(1)).alias("_size")
    )
    in_order = Window.partitionBy("supplier_id").orderBy("_bucket")
    running = F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    quotas = bucket_sizes.withColumn("_through", running).select(
        "supplier_id",
        "_bucket",
        (
            F.floor(F.col("_quota") * F.col("_through") / F.col("_n"))
            - F.floor(F.col("_quota") * (F.col("_through") - F.col("_size")) / F.col("_n"))
        ).alias("_take"),
    )
    ranked = bucketed.join(quotas, ["supplier_id", "_bucket"]).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("supplier_id", "_bucket").orderBy("_key", "po_id"))
    )
    return ranked.where(F.col("_rank") <= F.col("_take")).select(*clean.columns)
