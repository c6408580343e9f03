"""Supplier scorecard: delivery, lead-time volatility, tariff exposure and defects.

Every master supplier gets one row.  KPIs cover the supplier's delivered clean
POs (in-transit count: any status 'In Transit'); a supplier with no deliveries
gets zeros, which scores 30.0 and Red because its on-time rate is 0.  POs of
unknown suppliers are ignored.  The score is computed on unrounded figures and
rounded to one place; the tier is read from the rounded score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.config import DEFAULT_CONFIG, ScorecardConfig
from procurelens.functions.kpis import (
    composite_score,
    kpi_figures,
    kpi_sums,
    rag_status,
)
from procurelens.functions.rounding import round_exact, round_money
from procurelens.operators.cleaning import CLEAN_ORDERS_SQL

SCORECARD_COLUMNS = [
    "supplier_id",
    "supplier_name",
    "country",
    "region",
    "primary_category",
    "delivered_pos",
    "in_transit_pos",
    "on_time_pos",
    "on_time_rate",
    "avg_lead_time_days",
    "median_lead_time_days",
    "lead_time_stdev_days",
    "total_base_spend",
    "total_landed_spend",
    "tariff_dollars",
    "tariff_exposure_pct",
    "defect_pos",
    "defect_rate_pct",
    "avg_customs_days",
    "composite_risk_score",
    "rag_status",
]


def supplier_figures(
    clean: DataFrame,
    suppliers: DataFrame,
    config: ScorecardConfig = DEFAULT_CONFIG,
    spend_all_statuses: bool = False,
) -> DataFrame:
    """Unrounded per-supplier figures for every master supplier.

    Aggregating before the join keeps the join input to one row per supplier.
    With ``spend_all_statuses`` spend, exposure and customs days cover POs of
    every status (the workbook's committed-spend view).
    """
    every_row = F.lit(True)
    scope = every_row if spend_all_statuses else None
    kpis = kpi_sums(clean, "supplier_id", spend_scope=scope, customs_scope=scope)
    spine = suppliers.select("supplier_id", "supplier_name", "country", "region", "primary_category")
    figures = spine.join(kpis, "supplier_id", "left").withColumns(
        kpi_figures() | {"median_lead_time": F.coalesce("lead_median", F.lit(0.0))}
    )
    raw_score = composite_score(
        F.col("on_time_rate"),
        F.col("lead_time_stdev"),
        F.col("tariff_exposure"),
        F.col("defect_rate"),
        config.weights,
        config.lead_time_stdev_cap_days,
    )
    return figures.withColumn("raw_score", raw_score)


def supplier_scorecard(
    clean: DataFrame,
    suppliers: DataFrame,
    config: ScorecardConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The 21-column scorecard, rates to 4 places, days to 1, money to cents."""
    figures = supplier_figures(clean, suppliers, config)
    score = round_exact(F.col("raw_score"), 1)
    return figures.select(
        "supplier_id",
        "supplier_name",
        "country",
        "region",
        "primary_category",
        F.col("delivered_pos").cast("long").alias("delivered_pos"),
        F.col("in_transit_pos").cast("long").alias("in_transit_pos"),
        F.col("on_time_pos").cast("long").alias("on_time_pos"),
        round_exact("on_time_rate", 4).alias("on_time_rate"),
        round_exact("avg_lead_time", 1).alias("avg_lead_time_days"),
        round_exact("median_lead_time", 1).alias("median_lead_time_days"),
        round_exact("lead_time_stdev", 1).alias("lead_time_stdev_days"),
        round_money("base_spend").alias("total_base_spend"),
        round_money("landed_spend").alias("total_landed_spend"),
        round_money("tariff_spend").alias("tariff_dollars"),
        round_exact("tariff_exposure", 4).alias("tariff_exposure_pct"),
        F.col("defect_pos").cast("long").alias("defect_pos"),
        round_exact("defect_rate", 4).alias("defect_rate_pct"),
        round_exact("avg_customs", 1).alias("avg_customs_days"),
        score.alias("composite_risk_score"),
        rag_status(score, config.tiers).alias("rag_status"),
    )


def committed_scorecard(
    clean: DataFrame,
    suppliers: DataFrame,
    config: ScorecardConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Scorecard whose spend, exposure and customs days cover POs of every status."""
    figures = supplier_figures(clean, suppliers, config, spend_all_statuses=True)
    score = round_exact(F.col("raw_score"), 1)
    return figures.select(
        "supplier_id",
        "supplier_name",
        "country",
        F.col("delivered_pos").cast("long").alias("delivered_pos"),
        F.col("on_time_pos").cast("long").alias("on_time_pos"),
        round_exact("on_time_rate", 4).alias("on_time_rate"),
        round_exact("avg_lead_time", 1).alias("avg_lead_time_days"),
        round_exact("lead_time_stdev", 1).alias("lead_time_stdev_days"),
        round_money("base_spend").alias("total_base_spend"),
        round_money("landed_spend").alias("total_landed_spend"),
        round_exact("tariff_exposure", 4).alias("tariff_exposure_pct"),
        round_exact("defect_rate", 4).alias("defect_rate_pct"),
        round_exact("avg_customs", 1).alias("avg_customs_days"),
        score.alias("composite_risk_score"),
        rag_status(score, config.tiers).alias("rag_status"),
    )


def ranked(scorecard: DataFrame) -> DataFrame:
    """Lowest risk first; ties broken by supplier_id."""
    return scorecard.orderBy("composite_risk_score", "supplier_id")


# Reference SQL (DuckDB) for the scorecard family.  Rounding goes through
# printf, which rounds the exact binary value with ties to even; the deviation
# comes from exact integer sums.


def _figures_sql(spend_all_statuses: bool) -> str:
    """CTEs ending in ``scored``: unrounded per-supplier figures and raw score."""
    spend = "TRUE" if spend_all_statuses else "po_status = 'Delivered'"
    return (
        "WITH clean AS ("
        + CLEAN_ORDERS_SQL
        + f"""),
kpi AS (
    SELECT
        supplier_id,
        count(*) FILTER (WHERE po_status = 'Delivered') AS n,
        count(*) FILTER (WHERE po_status = 'In Transit') AS in_transit,
        count(*) FILTER (WHERE po_status = 'Delivered' AND on_time_flag = 1) AS on_time,
        count(*) FILTER (WHERE po_status = 'Delivered' AND defect_flag = 'Y') AS defects,
        sum(CAST(lead_time_days AS HUGEINT)) FILTER (WHERE po_status = 'Delivered') AS lead_sum,
        sum(CAST(lead_time_days AS HUGEINT) * lead_time_days) FILTER (WHERE po_status = 'Delivered') AS lead_sq,
        median(lead_time_days) FILTER (WHERE po_status = 'Delivered') AS lead_median,
        avg(customs_clearance_days) FILTER (WHERE {spend}) AS customs,
        coalesce(sum(base_spend_usd) FILTER (WHERE {spend}), 0) AS base,
        coalesce(sum(landed_spend_usd) FILTER (WHERE {spend}), 0) AS landed
    FROM clean GROUP BY supplier_id
),
figures AS (
    SELECT
        s.supplier_id, s.supplier_name, s.country, s.region, s.primary_category,
        coalesce(k.n, 0) AS delivered_pos,
        coalesce(k.in_transit, 0) AS in_transit_pos,
        coalesce(k.on_time, 0) AS on_time_pos,
        coalesce(k.defects, 0) AS defect_pos,
        CASE WHEN k.n > 0 THEN k.on_time / k.n::DOUBLE ELSE 0.0 END AS r,
        CASE WHEN k.n > 0 THEN k.defects / k.n::DOUBLE ELSE 0.0 END AS f,
        CASE WHEN k.n > 0 THEN k.lead_sum::DOUBLE / k.n ELSE 0.0 END AS lead_mean,
        CASE WHEN k.n > 0 THEN k.lead_median::DOUBLE ELSE 0.0 END AS lead_median,
        CASE WHEN k.n > 0 THEN sqrt(greatest(
            (k.n::HUGEINT * k.lead_sq - k.lead_sum * k.lead_sum)::DOUBLE / (k.n::DOUBLE * k.n::DOUBLE), 0))
            ELSE 0.0 END AS s,
        coalesce(k.customs, 0.0) AS customs,
        coalesce(k.base, 0) AS base,
        coalesce(k.landed, 0) AS landed
    FROM suppliers s LEFT JOIN kpi k ON k.supplier_id = s.supplier_id
),
scored AS (
    SELECT *,
        CASE WHEN base > 0 THEN (landed - base)::DOUBLE / base::DOUBLE ELSE 0.0 END AS e
    FROM figures
),
penalties AS (
    SELECT *,
        (1.0 - r) * 100.0 AS p_on_time,
        least(s / 20.0 * 100.0, 100.0) AS p_volatility,
        e * 100.0 AS p_tariff,
        f * 100.0 AS p_defect
    FROM scored
),
rounded AS (
    SELECT *,
        printf('%.1f', 0.30 * p_on_time + 0.20 * p_volatility + 0.25 * p_tariff + 0.25 * p_defect)::DOUBLE AS score
    FROM penalties
)
"""
    )


_CARD_SELECT = """
SELECT
    supplier_id, supplier_name, country, region, primary_category,
    delivered_pos::BIGINT AS delivered_pos, in_transit_pos::BIGINT AS in_transit_pos,
    on_time_pos::BIGINT AS on_time_pos,
    printf('%.4f', r)::DOUBLE AS on_time_rate,
    printf('%.1f', lead_mean)::DOUBLE AS avg_lead_time_days,
    printf('%.1f', lead_median)::DOUBLE AS median_lead_time_days,
    printf('%.1f', s)::DOUBLE AS lead_time_stdev_days,
    CAST(round_even(base, 2) AS DECIMAL(38,2)) AS total_base_spend,
    CAST(round_even(landed, 2) AS DECIMAL(38,2)) AS total_landed_spend,
    CAST(round_even(landed - base, 2) AS DECIMAL(38,2)) AS tariff_dollars,
    printf('%.4f', e)::DOUBLE AS tariff_exposure_pct,
    defect_pos::BIGINT AS defect_pos,
    printf('%.4f', f)::DOUBLE AS defect_rate_pct,
    printf('%.1f', customs)::DOUBLE AS avg_customs_days,
    score AS composite_risk_score,
    CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
FROM rounded
"""

SCORECARD_FIGURES_SQL = _figures_sql(False)

SUPPLIER_SCORECARD_SQL = SCORECARD_FIGURES_SQL + _CARD_SELECT + "ORDER BY composite_risk_score, supplier_id\n"

COMMITTED_SCORECARD_SQL = _figures_sql(True) + """
SELECT
    supplier_id, supplier_name, country,
    delivered_pos::BIGINT AS delivered_pos, on_time_pos::BIGINT AS on_time_pos,
    printf('%.4f', r)::DOUBLE AS on_time_rate,
    printf('%.1f', lead_mean)::DOUBLE AS avg_lead_time_days,
    printf('%.1f', s)::DOUBLE AS lead_time_stdev_days,
    CAST(round_even(base, 2) AS DECIMAL(38,2)) AS total_base_spend,
    CAST(round_even(landed, 2) AS DECIMAL(38,2)) AS total_landed_spend,
    printf('%.4f', e)::DOUBLE AS tariff_exposure_pct,
    printf('%.4f', f)::DOUBLE AS defect_rate_pct,
    printf('%.1f', customs)::DOUBLE AS avg_customs_days,
    score AS composite_risk_score,
    CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
FROM rounded
"""

SCORECARD_VALIDATION_SQL = (
    "WITH card AS ("
    + SCORECARD_FIGURES_SQL
    + _CARD_SELECT
    + """)
SELECT supplier_id, 'rag_status' AS column_name, 'tier' AS rule FROM card
WHERE rag_status <> CASE WHEN composite_risk_score >= 30 THEN 'Red'
                         WHEN composite_risk_score >= 15 THEN 'Yellow' ELSE 'Green' END
UNION ALL
SELECT supplier_id, 'composite_risk_score', 'range' FROM card
WHERE composite_risk_score < 0 OR composite_risk_score > 100
UNION ALL
SELECT supplier_id, 'on_time_rate', 'range' FROM card WHERE on_time_rate < 0 OR on_time_rate > 1
UNION ALL
SELECT supplier_id, 'tariff_exposure_pct', 'range' FROM card WHERE tariff_exposure_pct < 0 OR tariff_exposure_pct > 1
UNION ALL
SELECT supplier_id, 'defect_rate_pct', 'range' FROM card WHERE defect_rate_pct < 0 OR defect_rate_pct > 1
UNION ALL
SELECT supplier_id, 'supplier_name', 'not_null' FROM card WHERE supplier_name IS NULL
"""
)
