"""The stored change history of purchase orders, extended by what has landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.versions import VERSION_COLUMNS, order_versions
from procurelens.schemas import PURCHASE_ORDERS
from procurelens.session import run_folder
from procurelens.sources.store import PartStore, run_id
from procurelens.sources.tables import read_table

# Closed versions never change.  Of an order's current versions the one of the latest part counts.
CLOSED, CURRENT = "closed_versions", "current_versions"


class OrderHistory:
    """Versions of all orders under a shared folder; each addition is one committed part, named by its last ``ingest_seq``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, PartStore(spark, root)

    def stored_until(self) -> int | None:
        latest = self.store.latest_part()
        return int(latest.split("-")[0]) if latest else None

    def _current(self, po_ids: DataFrame | None = None) -> DataFrame:
        rows = self.store.read_with_part(CURRENT)
        if po_ids is not None:
            rows = rows.join(po_ids, "po_id", "left_semi")
        return rows.groupBy("po_id").agg(F.max_by(F.struct("*"), "part_id").alias("row")).select("row.*").select(*VERSION_COLUMNS)

    def add(self, feed: DataFrame) -> None:
        """Take in the submissions behind the last stored ``ingest_seq``; those up to it are known and passed over."""
        until = self.stored_until()
        current = None
        if until is not None:
            feed = feed.where(F.col("ingest_seq") > until)
            current = self._current(feed.select("po_id").distinct())
        last = feed.agg(F.max("ingest_seq")).first()[0]
        if last is None:
            return
        part, attempt = f"{last:020d}-{run_id()}", self.store.new_attempt()
        path = self.store.write(order_versions(feed, current), "changes", part, attempt)
        changes = self.spark.read.parquet(path)
        self.store.write(changes.where(~F.col("is_current")), CLOSED, part, attempt)
        self.store.write(changes.where("is_current"), CURRENT, part, attempt)
        self.store.commit(part, attempt)

    def read(self) -> DataFrame:
        if self.stored_until() is None:
            return order_versions(self.spark.createDataFrame([], PURCHASE_ORDERS))
        return self.store.read(CLOSED).select(*VERSION_COLUMNS).unionByName(self._current())


def order_version_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every order with the period in which it was valid; a later run adds what has landed since."""
    history = OrderHistory(spark, target or run_folder(spark, "order_version_history"))
    history.add(read_table(spark, source_dir, "purchase_orders"))
    return history.read().select(
        "po_id", "version", "valid_from", "valid_to", "is_current", "submissions", "po_status", "unit_cost_usd", "actual_delivery_date"
    )
