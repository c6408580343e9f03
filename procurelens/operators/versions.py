"""The change history of purchase orders, read from their repeated submissions.

A submission opens a new version of its order if it differs from the one before it; otherwise it
counts towards the open version.  A stored current version can stand for the submissions
behind it, so adding a later part of the feed needs only the current versions of the orders in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.schemas import PURCHASE_ORDERS

TRACKED = [f.name for f in PURCHASE_ORDERS.fields if f.name not in ("po_id", "ingest_seq", "loaded_at")]
VERSION_COLUMNS = ["po_id", "version", "valid_from", "valid_to", "is_current", "submissions", "opened_by", *TRACKED]


def order_versions(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions of the orders in ``feed``, following on from their ``current`` versions where given.

    ``opened_by`` is the ``ingest_seq`` of the submission that opened the version.  Nulls equal nulls, and text
    is compared exactly.  One shuffle on ``po_id`` serves all steps.
    """
    entries = feed.select(
        "po_id", F.lit(None).cast("int").alias("version"), F.col("loaded_at").alias("valid_from"), F.lit(1).cast("long").alias("submissions"),
        F.col("ingest_seq").alias("opened_by"), *TRACKED,
    )
    if current is not None:
        entries = entries.unionByName(current.select(*entries.columns))
    in_order = Window.partitionBy("po_id").orderBy("opened_by")
    state = F.struct(*TRACKED)
    marked = entries.withColumn("opens", (~state.eqNullSafe(F.lag(state).over(in_order))).cast("int"))
    first = F.coalesce(F.first("version").over(in_order), F.lit(1))
    numbered = marked.withColumn("version", (first - 1 + F.sum("opens").over(in_order)).cast("int"))
    opening = F.min_by(F.struct("valid_from", "opened_by", *TRACKED), "opened_by").alias("opening")
    versions = numbered.groupBy("po_id", "version").agg(F.sum("submissions").alias("submissions"), opening)
    by_version = Window.partitionBy("po_id").orderBy("version")
    following = F.lead(F.struct("opening.valid_from")).over(by_version)
    return versions.withColumn("following", following).select(
        "po_id", "version", "submissions", "opening.*", F.col("following.valid_from").alias("valid_to"), F.col("following").isNull().alias("is_current")
    ).select(*VERSION_COLUMNS)


# Reference SQL (DuckDB) over the whole feed.
ORDER_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, CASE WHEN lag(s) OVER w IS NOT DISTINCT FROM s AND lag(ingest_seq) OVER w IS NOT NULL THEN 0 ELSE 1 END AS opens
    FROM (SELECT *, row({', '.join(TRACKED)}) AS s FROM purchase_orders)
    WINDOW w AS (PARTITION BY po_id ORDER BY ingest_seq)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY po_id ORDER BY ingest_seq)::INTEGER AS version FROM marked),
versions AS (
    SELECT po_id, version, min(loaded_at) FILTER (WHERE opens = 1) AS valid_from, count(*)::BIGINT AS submissions,
           arg_min(po_status, ingest_seq) AS po_status, max(unit_cost_usd) AS unit_cost_usd, max(actual_delivery_date) AS actual_delivery_date
    FROM numbered GROUP BY po_id, version
)
SELECT po_id, version, valid_from, lead(valid_from) OVER v AS valid_to, lead(version) OVER v IS NULL AS is_current, submissions,
       po_status, unit_cost_usd, actual_delivery_date
FROM versions WINDOW v AS (PARTITION BY po_id ORDER BY version)
"""
