"""Named views over the inputs for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators.cleaning import first_submissions

DEDUPLICATED_VIEW = "clean_purchase_orders"


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each input under its name and the raw POs cut to first submissions.

    The deduplicated view changes nothing else: text is untrimmed and dates
    stay as text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if "purchase_orders" in tables:
        first_submissions(tables["purchase_orders"]).createOrReplaceTempView(DEDUPLICATED_VIEW)
    return [*tables, DEDUPLICATED_VIEW]


# Reference SQL (DuckDB) for the deduplicated view.
DEDUPLICATED_ORDERS_SQL = """
SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY ingest_seq) = 1
"""
