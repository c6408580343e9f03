"""Low-risk suppliers that could take over what high-risk ones deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.kpis import is_delivered
from procurelens.operators.cleaning import CLEAN_ORDERS_SQL
from procurelens.operators.scorecard import SUPPLIER_SCORECARD_SQL


def alternate_suppliers(clean: DataFrame, card: DataFrame, k: int = 3) -> DataFrame:
    """For every Red supplier and product code, the ``k`` Green suppliers with the lowest average landed cost of the code.

    The shortlist is made once for each code, so a Red supplier meets ``k`` others at
    most, however many deliver the code.  Without any Green one there is a row with position 0.
    """
    priced = clean.where(is_delivered() & F.col("landed_cost_per_unit").isNotNull())
    average = F.sum("landed_cost_per_unit").cast("double") / F.count(F.lit(1))
    costs = priced.groupBy("supplier_id", "hs_code").agg(average.alias("cost"))
    tiers = card.select("supplier_id", "rag_status", "composite_risk_score")
    rated = costs.join(tiers, "supplier_id")
    cheapest = Window.partitionBy("hs_code").orderBy("cost", "supplier_id")
    shortlist = rated.where("rag_status = 'Green'").withColumn("position", F.row_number().over(cheapest)).where(F.col("position") <= k)
    shortlist = shortlist.select(
        "hs_code", "position", F.col("supplier_id").alias("alternate_supplier_id"), F.col("cost").alias("alternate_avg_landed_unit_cost"),
        F.col("composite_risk_score").alias("alternate_risk_score"),
    )
    red = rated.where("rag_status = 'Red'").select("supplier_id", "hs_code", F.col("cost").alias("avg_landed_unit_cost"))
    return red.join(shortlist, "hs_code", "left").select(
        "supplier_id", "hs_code", F.coalesce("position", F.lit(0)).alias("position"), "avg_landed_unit_cost",
        "alternate_supplier_id", "alternate_avg_landed_unit_cost", "alternate_risk_score",
    )


# Reference SQL (DuckDB) for a shortlist of three.
ALTERNATE_SUPPLIERS_SQL = "WITH clean AS (" + CLEAN_ORDERS_SQL + "), card AS (" + SUPPLIER_SCORECARD_SQL + """),
costs AS (
    SELECT c.supplier_id, c.hs_code, sum(landed_cost_per_unit)::DOUBLE / count(*) AS cost, any_value(k.rag_status) AS tier,
           any_value(k.composite_risk_score) AS score
    FROM clean c JOIN card k USING (supplier_id)
    WHERE po_status = 'Delivered' AND unit_cost_usd IS NOT NULL GROUP BY c.supplier_id, c.hs_code
),
pairs AS (
    SELECT r.supplier_id, r.hs_code, r.cost, g.supplier_id AS other, g.cost AS other_cost, g.score AS other_score,
           row_number() OVER (PARTITION BY r.supplier_id, r.hs_code ORDER BY g.cost, g.supplier_id) AS n
    FROM costs r LEFT JOIN costs g ON g.hs_code = r.hs_code AND g.tier = 'Green' WHERE r.tier = 'Red'
)
SELECT supplier_id, hs_code, CASE WHEN other IS NULL THEN 0 ELSE n END::INTEGER AS position, cost AS avg_landed_unit_cost,
       other AS alternate_supplier_id, other_cost AS alternate_avg_landed_unit_cost, other_score AS alternate_risk_score
FROM pairs WHERE n <= 3
"""
