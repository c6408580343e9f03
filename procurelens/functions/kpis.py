"""KPI expressions defined once and shared by the scorecard, reports and measures.

Aggregates are split in two steps: ``kpi_aggregates`` gives the additive
per-group sums (all partially aggregated map-side, so a dominant supplier costs
no more than any other) and ``kpi_figures`` turns them into rates, means and the
population standard deviation.  The deviation comes from exact integer sums,
so it does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import ScoreWeights, TierThresholds


def is_delivered() -> Column:
    """Normalized status Delivered."""
    return F.col("po_status") == "Delivered"


def kpi_aggregates(
    delivered: Column | None = None,
    spend_scope: Column | None = None,
    customs_scope: Column | None = None,
) -> list[Column]:
    """Per-group sums over clean POs; spend and customs may cover another set of rows."""
    delivered = is_delivered() if delivered is None else delivered
    spend_scope = delivered if spend_scope is None else spend_scope
    customs_scope = delivered if customs_scope is None else customs_scope
    lead = F.col("lead_time_days").cast("long")
    return [
        F.count_if(delivered).alias("delivered_pos"),
        F.count_if(F.col("po_status") == "In Transit").alias("in_transit_pos"),
        F.count_if(delivered & (F.col("on_time_flag") == 1)).alias("on_time_pos"),
        F.count_if(delivered & (F.col("defect_flag") == "Y")).alias("defect_pos"),
        F.sum(F.when(delivered, lead)).alias("lead_sum"),
        F.sum(F.when(delivered, lead * lead)).alias("lead_sum_sq"),
        F.sum(F.when(customs_scope, F.col("customs_clearance_days").cast("long"))).alias("customs_sum"),
        F.count_if(customs_scope).alias("customs_pos"),
        F.sum(F.when(spend_scope, F.col("base_spend_usd"))).alias("base_sum"),
        F.sum(F.when(spend_scope, F.col("landed_spend_usd"))).alias("landed_sum"),
    ]


def kpi_sums(clean: DataFrame, key: str, **scopes: Column) -> DataFrame:
    """The sums of ``kpi_aggregates`` for each ``key``, with the exact median lead time of deliveries.

    Sums are taken for each lead time first, of which a key has few; the median is then read off their running count.
    """
    by_lead_time = clean.groupBy(key, "lead_time_days").agg(*kpi_aggregates(**scopes))
    sums = [c for c in by_lead_time.columns if c not in (key, "lead_time_days")]
    whole = Window.partitionBy(key)
    counted = by_lead_time.withColumns({
        "_all": F.sum("delivered_pos").over(whole),
        "_upto": F.sum("delivered_pos").over(whole.orderBy("lead_time_days").rowsBetween(Window.unboundedPreceding, 0)),
    })

    def at(place: Column) -> Column:
        inside = (place <= F.col("_upto")) & (place > F.col("_upto") - F.col("delivered_pos"))
        return F.max(F.when(inside, F.col("lead_time_days")))

    middle = (at(F.floor((F.col("_all") + 1) / 2)) + at(F.floor(F.col("_all") / 2) + 1)) / 2
    return counted.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums], middle.alias("lead_median"))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, 0 when whole is 0 or null."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double")).otherwise(F.lit(0.0))


def population_stdev(n: Column, total: Column, total_sq: Column) -> Column:
    """sqrt((n * sum(x^2) - sum(x)^2) / n^2) from exact integer sums; 0 without rows."""
    big_n = n.cast("decimal(38,0)")
    numerator = big_n * total_sq.cast("decimal(38,0)") - total.cast("decimal(38,0)") * total.cast(
        "decimal(38,0)"
    )
    variance = numerator.cast("double") / (n.cast("double") * n.cast("double"))
    return F.when(n > 0, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(F.lit(0.0))


def kpi_figures() -> dict[str, Column]:
    """Unrounded figures from the columns made by ``kpi_aggregates``; 0 when nothing qualifies."""
    n = F.coalesce(F.col("delivered_pos"), F.lit(0))
    base = F.coalesce(F.col("base_sum"), F.lit(0))
    landed = F.coalesce(F.col("landed_sum"), F.lit(0))
    tariff = landed - base
    return {
        "delivered_pos": n,
        "in_transit_pos": F.coalesce(F.col("in_transit_pos"), F.lit(0)),
        "on_time_pos": F.coalesce(F.col("on_time_pos"), F.lit(0)),
        "defect_pos": F.coalesce(F.col("defect_pos"), F.lit(0)),
        "on_time_rate": share(F.col("on_time_pos"), n),
        "defect_rate": share(F.col("defect_pos"), n),
        "avg_lead_time": share(F.col("lead_sum"), n),
        "lead_time_stdev": population_stdev(n, F.col("lead_sum"), F.col("lead_sum_sq")),
        "avg_customs": share(F.col("customs_sum"), F.col("customs_pos")),
        "base_spend": base,
        "landed_spend": landed,
        "tariff_spend": tariff,
        "tariff_exposure": share(tariff, base),
    }


def risk_penalties(
    on_time_rate: Column,
    stdev: Column,
    exposure: Column,
    defect_rate: Column,
    stdev_cap_days: float = 20.0,
) -> tuple[Column, Column, Column, Column]:
    """The four driver penalties on a 0-100 scale; only volatility is capped."""
    return (
        (F.lit(1.0) - on_time_rate) * F.lit(100.0),
        F.least(stdev / F.lit(float(stdev_cap_days)) * F.lit(100.0), F.lit(100.0)),
        exposure * F.lit(100.0),
        defect_rate * F.lit(100.0),
    )


def composite_score(
    on_time_rate: Column,
    stdev: Column,
    exposure: Column,
    defect_rate: Column,
    weights: ScoreWeights,
    stdev_cap_days: float = 20.0,
) -> Column:
    """Weighted sum of the penalties in doubles, added left to right; not rounded."""
    penalties = risk_penalties(on_time_rate, stdev, exposure, defect_rate, stdev_cap_days)
    terms = [F.lit(float(w)) * p for w, p in zip(weights, penalties)]
    return terms[0] + terms[1] + terms[2] + terms[3]


def rag_status(score: Column, tiers: TierThresholds) -> Column:
    """Red, Yellow or Green with inclusive lower bounds; a null score stays null."""
    return (
        F.when(score >= F.lit(tiers.red), F.lit("Red"))
        .when(score >= F.lit(tiers.yellow), F.lit("Yellow"))
        .when(score.isNotNull(), F.lit("Green"))
    )
