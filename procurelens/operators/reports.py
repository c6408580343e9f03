"""Reports and dashboard measures over clean POs.

Inputs are clean order rows as made by ``cleaning.clean_order_rows`` (the clean
columns plus ``supplier_name``, ``supplier_known`` and ``tariff_matched``).
Name-keyed reports merge suppliers that share a name, as the SQL reports do.
Lead-time deviations come from exact sums (count, sum, sum of squares), which
add up across groups, so a report can aggregate per supplier first and merge
names afterwards without a second pass over the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import DEFAULT_CONFIG, ScorecardConfig, ScoreWeights
from procurelens.functions.kpis import (
    is_delivered,
    kpi_aggregates,
    kpi_figures,
    population_stdev,
    rag_status,
    risk_penalties,
    share,
)
from procurelens.functions.ordering import with_global_order
from procurelens.functions.rounding import round_exact, round_money, round_quotient
from procurelens.operators.cleaning import CLEAN_ORDERS_SQL
from procurelens.operators.scorecard import SCORECARD_FIGURES_SQL


def delivered_known(rows: DataFrame) -> DataFrame:
    """Delivered clean POs whose supplier exists in the master."""
    return rows.where(is_delivered() & F.col("supplier_known"))


def _on_time() -> Column:
    # A null actual date is not on time.
    return F.col("actual_delivery_date") <= F.col("promised_delivery_date")


def _measured_lead() -> Column:
    """Lead time only where an actual date exists (no 0 stands in)."""
    return F.when(
        F.col("actual_delivery_date").isNotNull(),
        F.datediff(F.col("actual_delivery_date"), F.col("po_date")).cast("long"),
    )


def on_time_report(rows: DataFrame) -> DataFrame:
    """On-time percentage per supplier name, country and region, best first."""
    grouped = delivered_known(rows).groupBy("supplier_name", "country", "region").agg(
        F.count(F.lit(1)).alias("delivered_pos"),
        F.count_if(F.coalesce(_on_time(), F.lit(False))).alias("on_time_pos"),
    )
    pct = F.lit(100.0) * F.col("on_time_pos").cast("double") / F.col("delivered_pos").cast("double")
    return grouped.withColumn("on_time_rate_pct", round_exact(pct, 2)).orderBy(
        F.desc("on_time_rate_pct"), "supplier_name", "country", "region"
    )


def lead_time_report(rows: DataFrame) -> DataFrame:
    """Lead-time mean and population deviation per supplier name, most volatile first.

    Rows without an actual date count in n_pos but not in the statistics.
    """
    lead = _measured_lead()
    grouped = delivered_known(rows).groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("n_pos"),
        F.count(lead).alias("_n"),
        F.sum(lead).alias("_sum"),
        F.sum(lead * lead).alias("_sum_sq"),
    )
    has_lead = F.col("_n") > 0
    mean = F.col("_sum").cast("double") / F.col("_n").cast("double")
    stdev = population_stdev(F.col("_n"), F.col("_sum"), F.col("_sum_sq"))
    return grouped.select(
        "supplier_name",
        "n_pos",
        F.when(has_lead, round_exact(mean, 1)).alias("avg_lead_time_days"),
        F.when(has_lead, round_exact(stdev, 1)).alias("lead_time_stdev_days"),
    ).orderBy(F.desc_nulls_last("lead_time_stdev_days"), "supplier_name")


def priced_matched(rows: DataFrame) -> DataFrame:
    """Delivered POs with a cost, a known supplier and a duty schedule row."""
    return delivered_known(rows).where(
        F.col("unit_cost_usd").isNotNull() & F.col("tariff_matched")
    )


def landed_cost_report(rows: DataFrame) -> DataFrame:
    """Quoted against landed unit cost and total spend per supplier name, largest first.

    Averages are per PO, not weighted by quantity, and are rounded exactly.
    """
    grouped = priced_matched(rows).groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("unit_cost_usd").alias("_cost_sum"),
        F.sum("base_effective_rate").alias("_rate_sum"),
        F.sum("landed_cost_per_unit").alias("_landed_unit_sum"),
        F.sum("base_spend_usd").alias("_base"),
        F.sum("landed_spend_usd").alias("_landed"),
        F.sum("tariff_dollars").alias("_tariff"),
    )
    n = F.col("_n")
    return grouped.select(
        "supplier_name",
        round_quotient(F.col("_cost_sum"), n, 2, 2).alias("avg_quoted_unit_cost"),
        round_quotient(F.col("_rate_sum") * F.lit(100), n, 1, 4)
        .cast("double")
        .alias("avg_tariff_rate_pct"),
        round_quotient(F.col("_landed_unit_sum"), n, 2, 6).alias("avg_landed_cost_per_unit"),
        round_money("_base").alias("total_base_spend"),
        round_money("_landed").alias("total_landed_spend"),
        round_money("_tariff").alias("total_tariff_dollars"),
    ).orderBy(F.desc("total_landed_spend"), "supplier_name")


def defect_units_per_po(defects: DataFrame) -> DataFrame:
    """Distinct defect log rows per po_id: exact repeats count once.

    Hash-partitioning on po_id first serves both the removal of exact repeats
    and the per-PO sums, so the log is shuffled once.
    """
    return (
        defects.repartition("po_id")
        .distinct()
        .groupBy("po_id")
        .agg(F.count(F.lit(1)).alias("defect_rows"), F.sum("defect_qty").alias("defect_units"))
    )


def defect_report(rows: DataFrame, defects: DataFrame) -> DataFrame:
    """Share of delivered POs flagged defective and defective units per name, worst first.

    The log is summed per PO before the join, so several log rows never
    multiply a PO.
    """
    per_po = defect_units_per_po(defects).select("po_id", "defect_units")
    delivered = delivered_known(rows).select("po_id", "supplier_name", "defect_flag")
    grouped = delivered.join(per_po, "po_id", "left").groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("delivered_pos"),
        F.count_if(F.col("defect_flag") == "Y").alias("defect_pos"),
        F.coalesce(F.sum("defect_units"), F.lit(0)).cast("long").alias("total_defect_units"),
    )
    pct = F.lit(100.0) * F.col("defect_pos").cast("double") / F.col("delivered_pos").cast("double")
    return grouped.select(
        "supplier_name",
        "delivered_pos",
        "defect_pos",
        round_exact(pct, 2).alias("defect_rate_pct"),
        "total_defect_units",
    ).orderBy(F.desc("defect_rate_pct"), "supplier_name")


def priced_scorecard(rows: DataFrame, config: ScorecardConfig = DEFAULT_CONFIG) -> DataFrame:
    """The risk score over priced, tariff-matched deliveries only, percentages as in SQL.

    Suppliers without such rows are absent.  A blank score reads as Green.
    """
    lead = _measured_lead()
    grouped = priced_matched(rows).groupBy("supplier_id", "supplier_name", "country").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(_on_time(), F.lit(False))).alias("_on_time"),
        F.count_if(F.col("defect_flag") == "Y").alias("_defects"),
        F.count(lead).alias("_lead_n"),
        F.sum(lead).alias("_lead_sum"),
        F.sum(lead * lead).alias("_lead_sum_sq"),
        F.sum("base_spend_usd").alias("_base"),
        F.sum("landed_spend_usd").alias("_landed"),
    )
    n = F.col("_n").cast("double")
    r = F.col("_on_time").cast("double") / n
    d = F.col("_defects").cast("double") / n
    has_lead = F.col("_lead_n") > 0
    mean = F.when(has_lead, F.col("_lead_sum").cast("double") / F.col("_lead_n").cast("double"))
    stdev = F.when(has_lead, population_stdev(F.col("_lead_n"), F.col("_lead_sum"), F.col("_lead_sum_sq")))
    base = F.col("_base").cast("double")
    exposure = F.when(base != 0, (F.col("_landed") - F.col("_base")).cast("double") / base)
    w = config.weights
    cap = F.lit(float(config.lead_time_stdev_cap_days))
    raw = (
        F.lit(w.on_time) * (F.lit(1.0) - r) * F.lit(100.0)
        + F.lit(w.volatility) * F.least(stdev / cap * F.lit(100.0), F.lit(100.0))
        + F.lit(w.tariff) * (exposure * F.lit(100.0))
        + F.lit(w.defect) * (d * F.lit(100.0))
    )
    score = round_exact(F.when(stdev.isNotNull(), raw), 1)
    tier = F.coalesce(rag_status(score, config.tiers), F.lit("Green"))
    return grouped.select(
        "supplier_id",
        "supplier_name",
        "country",
        round_exact(F.lit(100.0) * r, 1).alias("on_time_pct"),
        round_exact(mean, 1).alias("avg_lead_time_days"),
        round_exact(stdev, 1).alias("lead_time_stdev_days"),
        round_money("_base").alias("base_spend"),
        round_money("_landed").alias("landed_spend"),
        round_exact(F.lit(100.0) * exposure, 1).alias("tariff_exposure_pct"),
        round_exact(F.lit(100.0) * d, 1).alias("defect_rate_pct"),
        score.alias("composite_risk_score"),
        tier.alias("rag_status"),
    ).orderBy("composite_risk_score", "supplier_id")


def group_measures(rows: DataFrame, dims: list[str], config: ScorecardConfig = DEFAULT_CONFIG) -> DataFrame:
    """The dashboard's twelve measures over delivered POs of known suppliers at any grain."""
    grouped = delivered_known(rows).groupBy(*dims).agg(*kpi_aggregates()).withColumns(kpi_figures())
    penalties = risk_penalties(
        F.col("on_time_rate"),
        F.col("lead_time_stdev"),
        F.col("tariff_exposure"),
        F.col("defect_rate"),
        config.lead_time_stdev_cap_days,
    )
    terms = [F.lit(float(wt)) * p for wt, p in zip(config.weights, penalties)]
    score = round_exact(terms[0] + terms[1] + terms[2] + terms[3], 1)
    return grouped.select(
        *dims,
        F.col("delivered_pos").cast("long").alias("delivered_pos"),
        F.col("base_spend").cast("decimal(38,6)").alias("base_spend"),
        F.col("landed_spend").cast("decimal(38,6)").alias("landed_spend"),
        F.col("tariff_spend").cast("decimal(38,6)").alias("tariff_dollars"),
        F.col("tariff_exposure").alias("tariff_exposure"),
        "on_time_rate",
        "defect_rate",
        F.col("avg_lead_time").alias("avg_lead_time_days"),
        F.col("lead_time_stdev").alias("lead_time_stdev_days"),
        F.col("avg_customs").alias("avg_customs_days"),
        score.alias("composite_risk_score"),
        rag_status(score, config.tiers).alias("rag_status"),
    )


def measures_cube(rows: DataFrame) -> DataFrame:
    """Counts, spend and on-time rate at region > country > category subtotal levels.

    Orders are summed once per region, country and category; the four levels
    are rolled up from these few rows.
    """
    finest = delivered_known(rows).groupBy("region", "country", "product_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("landed_spend_usd").alias("_landed"),
        F.sum("tariff_dollars").alias("_tariff"),
        F.count_if(F.col("on_time_flag") == 1).alias("_on_time"),
    )
    cube = finest.rollup("region", "country", "product_category").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").alias("delivered_pos"),
        *(F.sum(name).alias(name) for name in ("_landed", "_tariff", "_on_time")),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return cube.select(
        level.cast("int").alias("level"),
        "region",
        "country",
        "product_category",
        "delivered_pos",
        round_money(F.coalesce(F.col("_landed"), F.lit(0))).alias("landed_spend"),
        round_money(F.coalesce(F.col("_tariff"), F.lit(0))).alias("tariff_dollars"),
        share(F.col("_on_time"), F.col("delivered_pos")).alias("on_time_rate"),
    )


def portfolio_kpis(rows: DataFrame) -> DataFrame:
    """Headline landed spend, tariff dollars, on-time and defect rate; unknown suppliers included."""
    totals = rows.where(is_delivered()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("landed_spend_usd").alias("_landed"),
        F.sum("tariff_dollars").alias("_tariff"),
        F.count_if(F.col("on_time_flag") == 1).alias("_on_time"),
        F.count_if(F.col("defect_flag") == "Y").alias("_defects"),
    )
    return totals.select(
        round_money(F.coalesce(F.col("_landed"), F.lit(0))).alias("landed_spend"),
        round_money(F.coalesce(F.col("_tariff"), F.lit(0))).alias("tariff_dollars"),
        share(F.col("_on_time"), F.col("_n")).alias("on_time_rate"),
        share(F.col("_defects"), F.col("_n")).alias("defect_rate"),
    )


def spend_breakdown(scorecard: DataFrame) -> DataFrame:
    """Each supplier's delivered landed spend split into base cost and tariff."""
    parts = F.array(
        F.struct(F.lit("base").alias("component"), F.col("total_base_spend").alias("usd")),
        F.struct(F.lit("tariff").alias("component"), F.col("tariff_dollars").alias("usd")),
    )
    return scorecard.select("supplier_id", "supplier_name", F.inline(parts))


def monthly_lead_time(rows: DataFrame) -> DataFrame:
    """Average lead time per order month and supplier name (0 stands in for no actual date)."""
    grouped = (
        delivered_known(rows)
        .withColumn("po_year_month", F.date_format("po_date", "yyyy-MM"))
        .groupBy("po_year_month", "supplier_name")
        .agg(F.count(F.lit(1)).alias("delivered_pos"), F.sum("lead_time_days").alias("_sum"))
    )
    mean = F.col("_sum").cast("double") / F.col("delivered_pos").cast("double")
    return grouped.select(
        "po_year_month", "supplier_name", "delivered_pos", round_exact(mean, 1).alias("avg_lead_time_days")
    )


def country_quality(rows: DataFrame) -> DataFrame:
    """Defect rate and mean customs clearance days by origin country."""
    grouped = delivered_known(rows).groupBy("country").agg(
        F.count(F.lit(1)).alias("delivered_pos"),
        F.count_if(F.col("defect_flag") == "Y").alias("_defects"),
        F.sum(F.col("customs_clearance_days").cast("long")).alias("_customs"),
    )
    return grouped.select(
        "country",
        "delivered_pos",
        share(F.col("_defects"), F.col("delivered_pos")).alias("defect_rate"),
        share(F.col("_customs"), F.col("delivered_pos")).alias("avg_customs_days"),
    )


def supplier_monthly_trend(rows: DataFrame) -> DataFrame:
    """On-time rate per supplier and delivery month, with a trailing three-month rate.

    The trailing window spans calendar months (this one and the two before),
    so a month without deliveries is a gap, not a skipped row.  The window runs
    over monthly aggregates, at most one row per supplier and month.
    """
    monthly = (
        rows.where(is_delivered() & F.col("actual_delivery_date").isNotNull())
        .withColumn("_month_start", F.trunc("actual_delivery_date", "month"))
        .groupBy("supplier_id", "_month_start")
        .agg(
            F.count(F.lit(1)).alias("delivered_pos"),
            F.count_if(F.col("on_time_flag") == 1).alias("on_time_pos"),
        )
        .withColumn(
            "_month_index", F.year("_month_start") * 12 + F.month("_month_start")
        )
    )
    trailing = Window.partitionBy("supplier_id").orderBy("_month_index").rangeBetween(-2, 0)
    return monthly.select(
        "supplier_id",
        F.date_format("_month_start", "yyyy-MM").alias("delivery_month"),
        "delivered_pos",
        "on_time_pos",
        share(F.col("on_time_pos"), F.col("delivered_pos")).alias("on_time_rate"),
        share(
            F.sum("on_time_pos").over(trailing), F.sum("delivered_pos").over(trailing)
        ).alias("trailing_3m_rate"),
    )


def supplier_spend_concentration(figures: DataFrame) -> DataFrame:
    """Suppliers ranked by delivered landed spend with share and cumulative share.

    Ranks and running sums come from a distributed global ordering, so no
    task ever holds the whole supplier table.
    """
    base = figures.select("supplier_id", F.col("landed_spend").cast("double").alias("landed_spend"))
    ordered = with_global_order(
        base, [F.desc("landed_spend"), F.asc("supplier_id")], "spend_rank", running_of="landed_spend"
    )
    total = F.col("total_landed_spend")
    return ordered.select(
        "supplier_id",
        "spend_rank",
        "landed_spend",
        F.when(total != 0, F.col("landed_spend") / total).otherwise(F.lit(0.0)).alias("share"),
        F.when(total != 0, F.col("running_landed_spend") / total).otherwise(F.lit(0.0)).alias("cumulative_share"),
    )


def scorecard_totals(figures: DataFrame) -> DataFrame:
    """Scorecard rows plus a blended TOTAL row with summed counts and recomputed rates."""
    rolled = figures.rollup("supplier_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("delivered_pos").alias("delivered_pos"),
        F.sum("on_time_pos").alias("on_time_pos"),
        F.sum("base_spend").alias("_base"),
        F.sum("landed_spend").alias("_landed"),
    )
    tariff = F.col("_landed") - F.col("_base")
    return rolled.select(
        F.when(F.col("_gid") == 1, F.lit("TOTAL")).otherwise(F.col("supplier_id")).alias("row_label"),
        F.col("delivered_pos").cast("long").alias("delivered_pos"),
        F.col("on_time_pos").cast("long").alias("on_time_pos"),
        round_exact(share(F.col("on_time_pos"), F.col("delivered_pos")), 4).alias("on_time_rate"),
        round_money("_base").alias("total_base_spend"),
        round_money("_landed").alias("total_landed_spend"),
        round_money(tariff).alias("tariff_dollars"),
        round_exact(share(tariff, F.col("_base")), 4).alias("tariff_exposure_pct"),
    )


_DRIVERS = ("on_time", "volatility", "tariff", "defect")


def risk_components(figures: DataFrame, config: ScorecardConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each supplier's score as four driver penalties and weighted points, unrounded."""
    penalties = risk_penalties(
        F.col("on_time_rate"),
        F.col("lead_time_stdev"),
        F.col("tariff_exposure"),
        F.col("defect_rate"),
        config.lead_time_stdev_cap_days,
    )
    parts = F.array(
        *[
            F.struct(
                F.lit(name).alias("driver"),
                penalty.alias("penalty"),
                F.lit(float(weight)).alias("weight"),
                (F.lit(float(weight)) * penalty).alias("weighted_points"),
            )
            for name, penalty, weight in zip(_DRIVERS, penalties, config.weights)
        ]
    )
    return figures.select("supplier_id", F.inline(parts))


def ranked_summary(scorecard: DataFrame) -> DataFrame:
    """Suppliers from lowest to highest risk with their headline figures."""
    ordered = with_global_order(
        scorecard.select(
            "supplier_id",
            "supplier_name",
            "country",
            "on_time_rate",
            "avg_lead_time_days",
            "total_landed_spend",
            "composite_risk_score",
            "rag_status",
        ),
        [F.asc("composite_risk_score"), F.asc("supplier_id")],
        "position",
    )
    return ordered.select(
        "position",
        "supplier_id",
        "supplier_name",
        "country",
        "on_time_rate",
        "avg_lead_time_days",
        "total_landed_spend",
        "composite_risk_score",
        "rag_status",
    )


def _fixed(x: Column, places: int) -> Column:
    """Fixed-point text rounded exactly, ties to even, without thousands separators."""
    return F.format_string(f"%.{places}f", round_exact(x, places))


def _percent_text(c: str) -> Column:
    return F.concat(_fixed(F.lit(100.0) * F.col(c), 1), F.lit("%"))


def briefing_rows(scorecard: DataFrame) -> DataFrame:
    """The executive briefing table as display text, lowest risk first."""
    pct = _percent_text
    return scorecard.select(
        "supplier_id",
        "supplier_name",
        F.concat(F.col("country"), F.lit(" ("), F.col("region"), F.lit(")")).alias("origin"),
        pct("on_time_rate").alias("on_time"),
        F.concat(
            _fixed(F.col("avg_lead_time_days"), 1),
            F.lit("d (±"),
            _fixed(F.col("lead_time_stdev_days"), 1),
            F.lit(")"),
        ).alias("lead_time"),
        F.concat(
            F.lit("$"),
            _fixed(F.col("total_landed_spend").cast("double") / F.lit(1_000_000.0), 2),
            F.lit("M"),
        ).alias("landed_spend"),
        pct("tariff_exposure_pct").alias("tariff_exposure"),
        pct("defect_rate_pct").alias("defect"),
        _fixed(F.col("composite_risk_score"), 1).alias("risk_score"),
        F.col("rag_status").alias("rag"),
        "composite_risk_score",
    ).orderBy("composite_risk_score", "supplier_id").drop("composite_risk_score")


def tariff_exposure_by_country_code(rows: DataFrame) -> DataFrame:
    """Delivered spend and duty per origin country and HS code against the schedule rate."""
    grouped = delivered_known(rows).groupBy("country", "hs_code").agg(
        F.count(F.lit(1)).alias("pos"),
        F.sum("base_spend_usd").alias("_base"),
        F.sum("landed_spend_usd").alias("_landed"),
        F.sum("tariff_dollars").alias("_tariff"),
        F.max(F.when(F.col("tariff_matched"), F.col("base_effective_rate"))).alias("schedule_rate"),
    )
    zero = F.lit(0)
    return grouped.select(
        "country",
        "hs_code",
        "pos",
        round_money(F.coalesce(F.col("_base"), zero)).alias("base_spend"),
        round_money(F.coalesce(F.col("_landed"), zero)).alias("landed_spend"),
        round_money(F.coalesce(F.col("_tariff"), zero)).alias("tariff_dollars"),
        F.col("schedule_rate").cast("decimal(5,4)").alias("schedule_rate"),
        share(F.col("_tariff"), F.col("_base")).alias("effective_rate"),
    )


def untariffed_orders(rows: DataFrame) -> DataFrame:
    """Clean POs of known suppliers priced duty-free because no schedule row matches."""
    grouped = rows.where(F.col("supplier_known") & ~F.col("tariff_matched")).groupBy(
        "country", "hs_code"
    ).agg(F.count(F.lit(1)).alias("pos"), F.sum("base_spend_usd").alias("_base"))
    return grouped.select(
        "country", "hs_code", "pos", round_money(F.coalesce(F.col("_base"), F.lit(0))).alias("base_spend")
    )


DEFAULT_WEIGHT_SETS = {
    "default": ScoreWeights(0.30, 0.20, 0.25, 0.25),
    "delivery": ScoreWeights(0.50, 0.20, 0.15, 0.15),
    "tariff": ScoreWeights(0.15, 0.15, 0.55, 0.15),
}


def weight_sensitivity(
    figures: DataFrame,
    weight_sets: dict[str, ScoreWeights | tuple] | None = None,
    config: ScorecardConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Re-score every supplier under several weight sets; flag tiers that move.

    The sets are parameters, so they travel as a literal array exploded next to
    each supplier row: no join and no shuffle.
    """
    sets = {
        name: ScorecardConfig(weights=ScoreWeights(*w)).weights
        for name, w in (weight_sets or DEFAULT_WEIGHT_SETS).items()
    }
    baseline = sets.get("default", config.weights)
    penalties = risk_penalties(
        F.col("on_time_rate"),
        F.col("lead_time_stdev"),
        F.col("tariff_exposure"),
        F.col("defect_rate"),
        config.lead_time_stdev_cap_days,
    )
    names = ("p_on_time", "p_volatility", "p_tariff", "p_defect")
    choices = F.array(
        *[
            F.struct(
                F.lit(name).alias("weight_set"),
                *[F.lit(float(w)).alias(f"w{i}") for i, w in enumerate(weights)],
                F.lit(is_baseline).alias("_baseline"),
            )
            for name, weights, is_baseline in [
                ("default", baseline, True),
                *[(n, w, False) for n, w in sets.items()],
            ]
        ]
    )
    per_set = figures.select(
        "supplier_id", *[p.alias(n) for p, n in zip(penalties, names)], F.inline(choices)
    ).withColumn(
        "_raw",
        F.col("w0") * F.col("p_on_time")
        + F.col("w1") * F.col("p_volatility")
        + F.col("w2") * F.col("p_tariff")
        + F.col("w3") * F.col("p_defect"),
    )
    scored = per_set.withColumn("composite_risk_score", round_exact("_raw", 1)).withColumn(
        "rag_status", rag_status(F.col("composite_risk_score"), config.tiers)
    )
    baseline_tier = F.max(F.when(F.col("_baseline"), F.col("rag_status"))).over(Window.partitionBy("supplier_id"))
    return (
        scored.withColumn("_default_tier", baseline_tier)
        .where(~F.col("_baseline"))
        .select(
            "weight_set",
            "supplier_id",
            "composite_risk_score",
            "rag_status",
            (F.col("rag_status") != F.col("_default_tier")).alias("tier_changed"),
        )
    )


# Reference SQL (DuckDB) over views named like the inputs.  Rounding to d
# places goes through printf, which rounds the exact binary value, ties to even.
_CLEAN_CTE = "WITH clean AS (" + CLEAN_ORDERS_SQL + "),\n"
_DELIVERED_KNOWN_CTE = """delivered AS (
    SELECT c.*, s.supplier_name,
           date_diff('day', c.po_date, c.actual_delivery_date) AS measured_lead
    FROM clean c JOIN suppliers s ON s.supplier_id = c.supplier_id
    WHERE c.po_status = 'Delivered'
)
"""

ON_TIME_REPORT_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT supplier_name, country, region,
       count(*)::BIGINT AS delivered_pos,
       count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date)::BIGINT AS on_time_pos,
       printf('%.2f', 100.0::DOUBLE * count(*) FILTER (WHERE actual_delivery_date <= promised_delivery_date)
              / count(*))::DOUBLE AS on_time_rate_pct
FROM delivered GROUP BY supplier_name, country, region
ORDER BY on_time_rate_pct DESC, supplier_name, country, region
"""

LEAD_TIME_REPORT_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT supplier_name, count(*)::BIGINT AS n_pos,
       CASE WHEN count(measured_lead) > 0
            THEN printf('%.1f', sum(measured_lead)::DOUBLE / count(measured_lead))::DOUBLE END AS avg_lead_time_days,
       CASE WHEN count(measured_lead) > 0
            THEN printf('%.1f', sqrt(greatest(
                (count(measured_lead)::HUGEINT * sum(measured_lead::HUGEINT * measured_lead)
                 - sum(measured_lead::HUGEINT) * sum(measured_lead::HUGEINT))::DOUBLE
                / (count(measured_lead)::DOUBLE * count(measured_lead)), 0)))::DOUBLE END AS lead_time_stdev_days
FROM delivered GROUP BY supplier_name
ORDER BY lead_time_stdev_days DESC NULLS LAST, supplier_name
"""

DEFECT_REPORT_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """,
units AS (
    SELECT po_id, sum(defect_qty) AS defect_units FROM (SELECT DISTINCT * FROM quality_defects) GROUP BY po_id
)
SELECT d.supplier_name, count(*)::BIGINT AS delivered_pos,
       count(*) FILTER (WHERE d.defect_flag = 'Y')::BIGINT AS defect_pos,
       printf('%.2f', 100.0::DOUBLE * count(*) FILTER (WHERE d.defect_flag = 'Y') / count(*))::DOUBLE AS defect_rate_pct,
       coalesce(sum(u.defect_units), 0)::BIGINT AS total_defect_units
FROM delivered d LEFT JOIN units u ON u.po_id = d.po_id
GROUP BY d.supplier_name
ORDER BY defect_rate_pct DESC, supplier_name
"""

def _exact_mean_sql(units: str, divisor: str) -> str:
    """SQL for round-half-even of units / divisor, both whole numbers (divisor > 0)."""
    def positive(u: str) -> str:
        return (
            f"(({u}) // ({divisor}) + CASE WHEN 2 * (({u}) % ({divisor})) > ({divisor}) "
            f"OR (2 * (({u}) % ({divisor})) = ({divisor}) AND (({u}) // ({divisor})) % 2 = 1) THEN 1 ELSE 0 END)"
        )

    return f"(CASE WHEN ({units}) >= 0 THEN {positive(units)} ELSE -{positive('-(' + units + ')')} END)"


LANDED_COST_REPORT_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + f"""
SELECT d.supplier_name,
       CAST({_exact_mean_sql("sum(d.unit_cost_usd * 100)::HUGEINT", "count(*)")} / 100.0 AS DECIMAL(38,2))
           AS avg_quoted_unit_cost,
       ({_exact_mean_sql("sum(d.base_effective_rate * 10000)::HUGEINT", "count(*) * 10")} / 10.0)::DOUBLE
           AS avg_tariff_rate_pct,
       CAST({_exact_mean_sql("sum(d.landed_cost_per_unit * 1000000)::HUGEINT", "count(*) * 10000")} / 100.0
           AS DECIMAL(38,2)) AS avg_landed_cost_per_unit,
       CAST(round_even(sum(d.base_spend_usd), 2) AS DECIMAL(38,2)) AS total_base_spend,
       CAST(round_even(sum(d.landed_spend_usd), 2) AS DECIMAL(38,2)) AS total_landed_spend,
       CAST(round_even(sum(d.tariff_dollars), 2) AS DECIMAL(38,2)) AS total_tariff_dollars
FROM delivered d
JOIN tariff_reference t ON t.country = d.country AND t.hs_code = d.hs_code
WHERE d.unit_cost_usd IS NOT NULL
GROUP BY d.supplier_name
ORDER BY total_landed_spend DESC, supplier_name
"""

PORTFOLIO_KPIS_SQL = _CLEAN_CTE.rstrip(",\n") + """
SELECT CAST(round_even(coalesce(sum(landed_spend_usd), 0), 2) AS DECIMAL(38,2)) AS landed_spend,
       CAST(round_even(coalesce(sum(tariff_dollars), 0), 2) AS DECIMAL(38,2)) AS tariff_dollars,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE on_time_flag = 1)::DOUBLE / count(*) ELSE 0.0 END AS on_time_rate,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE defect_flag = 'Y')::DOUBLE / count(*) ELSE 0.0 END AS defect_rate
FROM clean WHERE po_status = 'Delivered'
"""

MONTHLY_LEAD_TIME_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT strftime(po_date, '%Y-%m') AS po_year_month, supplier_name, count(*)::BIGINT AS delivered_pos,
       printf('%.1f', sum(lead_time_days)::DOUBLE / count(*))::DOUBLE AS avg_lead_time_days
FROM delivered GROUP BY ALL
"""

COUNTRY_QUALITY_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT country, count(*)::BIGINT AS delivered_pos,
       count(*) FILTER (WHERE defect_flag = 'Y')::DOUBLE / count(*) AS defect_rate,
       sum(customs_clearance_days)::DOUBLE / count(*) AS avg_customs_days
FROM delivered GROUP BY country
"""

MEASURES_CUBE_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT (3 - (grouping(region) + grouping(country) + grouping(product_category)))::INTEGER AS level,
       region, country, product_category, count(*)::BIGINT AS delivered_pos,
       CAST(round_even(coalesce(sum(landed_spend_usd), 0), 2) AS DECIMAL(38,2)) AS landed_spend,
       CAST(round_even(coalesce(sum(tariff_dollars), 0), 2) AS DECIMAL(38,2)) AS tariff_dollars,
       count(*) FILTER (WHERE on_time_flag = 1)::DOUBLE / count(*) AS on_time_rate
FROM delivered GROUP BY ROLLUP (region, country, product_category)
"""

UNTARIFFED_ORDERS_SQL = _CLEAN_CTE.rstrip(",\n") + """
SELECT c.country, c.hs_code, count(*)::BIGINT AS pos,
       CAST(round_even(coalesce(sum(c.base_spend_usd), 0), 2) AS DECIMAL(38,2)) AS base_spend
FROM clean c
JOIN suppliers s ON s.supplier_id = c.supplier_id
LEFT JOIN tariff_reference t ON t.country = c.country AND t.hs_code = c.hs_code
WHERE t.hs_code IS NULL
GROUP BY c.country, c.hs_code
"""

TARIFF_EXPOSURE_BY_COUNTRY_CODE_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """
SELECT d.country, d.hs_code, count(*)::BIGINT AS pos,
       CAST(round_even(coalesce(sum(d.base_spend_usd), 0), 2) AS DECIMAL(38,2)) AS base_spend,
       CAST(round_even(coalesce(sum(d.landed_spend_usd), 0), 2) AS DECIMAL(38,2)) AS landed_spend,
       CAST(round_even(coalesce(sum(d.tariff_dollars), 0), 2) AS DECIMAL(38,2)) AS tariff_dollars,
       max(t.base_effective_rate) AS schedule_rate,
       CASE WHEN coalesce(sum(d.base_spend_usd), 0) > 0
            THEN sum(d.tariff_dollars)::DOUBLE / sum(d.base_spend_usd)::DOUBLE ELSE 0.0 END AS effective_rate
FROM delivered d LEFT JOIN tariff_reference t ON t.country = d.country AND t.hs_code = d.hs_code
GROUP BY d.country, d.hs_code
"""

_CARD_CTE = SCORECARD_FIGURES_SQL + """,
card AS (
    SELECT *, printf('%.4f', r)::DOUBLE AS on_time_rate, printf('%.1f', lead_mean)::DOUBLE AS avg_lead,
           printf('%.1f', s)::DOUBLE AS stdev_days, printf('%.4f', e)::DOUBLE AS exposure,
           printf('%.4f', f)::DOUBLE AS defect_rate,
           CAST(round_even(base, 2) AS DECIMAL(38,2)) AS total_base_spend,
           CAST(round_even(landed, 2) AS DECIMAL(38,2)) AS total_landed_spend,
           CAST(round_even(landed - base, 2) AS DECIMAL(38,2)) AS tariff_dollars,
           CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
    FROM rounded
)
"""

RISK_COMPONENTS_SQL = SCORECARD_FIGURES_SQL + """
SELECT supplier_id, 'on_time' AS driver, p_on_time AS penalty, 0.30::DOUBLE AS weight,
       0.30::DOUBLE * p_on_time AS weighted_points FROM penalties
UNION ALL SELECT supplier_id, 'volatility', p_volatility, 0.20::DOUBLE, 0.20::DOUBLE * p_volatility FROM penalties
UNION ALL SELECT supplier_id, 'tariff', p_tariff, 0.25::DOUBLE, 0.25::DOUBLE * p_tariff FROM penalties
UNION ALL SELECT supplier_id, 'defect', p_defect, 0.25::DOUBLE, 0.25::DOUBLE * p_defect FROM penalties
"""

WEIGHT_SENSITIVITY_SQL = SCORECARD_FIGURES_SQL + """,
sets AS (
    SELECT * FROM (VALUES ('default', 0.30, 0.20, 0.25, 0.25), ('delivery', 0.50, 0.20, 0.15, 0.15),
                          ('tariff', 0.15, 0.15, 0.55, 0.15)) AS t(weight_set, w1, w2, w3, w4)
),
rescored AS (
    SELECT sets.weight_set, p.supplier_id,
           printf('%.1f', sets.w1::DOUBLE * p.p_on_time + sets.w2::DOUBLE * p.p_volatility
                  + sets.w3::DOUBLE * p.p_tariff + sets.w4::DOUBLE * p.p_defect)::DOUBLE AS score
    FROM penalties p CROSS JOIN sets
),
tiers AS (
    SELECT *, CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
    FROM rescored
)
SELECT t.weight_set, t.supplier_id, t.score AS composite_risk_score, t.rag_status,
       t.rag_status <> d.rag_status AS tier_changed
FROM tiers t JOIN tiers d ON d.supplier_id = t.supplier_id AND d.weight_set = 'default'
"""

SCORECARD_TOTALS_SQL = SCORECARD_FIGURES_SQL + """
SELECT supplier_id AS row_label, delivered_pos::BIGINT AS delivered_pos, on_time_pos::BIGINT AS on_time_pos,
       printf('%.4f', r)::DOUBLE AS on_time_rate,
       CAST(round_even(base, 2) AS DECIMAL(38,2)) AS total_base_spend,
       CAST(round_even(landed, 2) AS DECIMAL(38,2)) AS total_landed_spend,
       CAST(round_even(landed - base, 2) AS DECIMAL(38,2)) AS tariff_dollars,
       printf('%.4f', e)::DOUBLE AS tariff_exposure_pct
FROM scored
UNION ALL
SELECT 'TOTAL', sum(delivered_pos)::BIGINT, sum(on_time_pos)::BIGINT,
       printf('%.4f', CASE WHEN sum(delivered_pos) > 0 THEN sum(on_time_pos)::DOUBLE / sum(delivered_pos) ELSE 0.0 END)::DOUBLE,
       CAST(round_even(sum(base), 2) AS DECIMAL(38,2)),
       CAST(round_even(sum(landed), 2) AS DECIMAL(38,2)),
       CAST(round_even(sum(landed) - sum(base), 2) AS DECIMAL(38,2)),
       printf('%.4f', CASE WHEN sum(base) > 0 THEN (sum(landed) - sum(base))::DOUBLE / sum(base)::DOUBLE ELSE 0.0 END)::DOUBLE
FROM scored
"""

SUPPLIER_SPEND_CONCENTRATION_SQL = SCORECARD_FIGURES_SQL + """,
shares AS (
    SELECT supplier_id, landed::DOUBLE AS landed_spend,
           CASE WHEN sum(landed::DOUBLE) OVER () <> 0 THEN landed::DOUBLE / sum(landed::DOUBLE) OVER () ELSE 0.0 END AS share
    FROM scored
)
SELECT supplier_id,
       row_number() OVER (ORDER BY landed_spend DESC, supplier_id)::INTEGER AS spend_rank,
       landed_spend, share,
       sum(share) OVER (ORDER BY landed_spend DESC, supplier_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_share
FROM shares
"""

SPEND_BREAKDOWN_SQL = _CARD_CTE + """
SELECT supplier_id, supplier_name, 'base' AS component, total_base_spend AS usd FROM card
UNION ALL SELECT supplier_id, supplier_name, 'tariff', tariff_dollars FROM card
"""

RANKED_SUMMARY_SQL = _CARD_CTE + """
SELECT row_number() OVER (ORDER BY score, supplier_id)::INTEGER AS position, supplier_id, supplier_name, country,
       on_time_rate, avg_lead AS avg_lead_time_days, total_landed_spend, score AS composite_risk_score, rag_status
FROM card
"""

BRIEFING_ROWS_SQL = _CARD_CTE + """
SELECT supplier_id, supplier_name, country || ' (' || region || ')' AS origin,
       printf('%.1f', 100.0 * on_time_rate) || '%' AS on_time,
       printf('%.1f', avg_lead) || 'd (±' || printf('%.1f', stdev_days) || ')' AS lead_time,
       '$' || printf('%.2f', total_landed_spend::DOUBLE / 1000000.0) || 'M' AS landed_spend,
       printf('%.1f', 100.0 * exposure) || '%' AS tariff_exposure,
       printf('%.1f', 100.0 * defect_rate) || '%' AS defect,
       printf('%.1f', score) AS risk_score,
       rag_status AS rag
FROM card ORDER BY score, supplier_id
"""

PRICED_SCORECARD_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """,
priced AS (
    SELECT d.supplier_id, d.supplier_name, d.country,
           count(*) AS n,
           count(*) FILTER (WHERE d.actual_delivery_date <= d.promised_delivery_date) AS on_time,
           count(*) FILTER (WHERE d.defect_flag = 'Y') AS defects,
           count(d.measured_lead) AS lead_n,
           sum(d.measured_lead::HUGEINT) AS lead_sum,
           sum(d.measured_lead::HUGEINT * d.measured_lead) AS lead_sq,
           sum(d.base_spend_usd) AS base, sum(d.landed_spend_usd) AS landed
    FROM delivered d JOIN tariff_reference t ON t.country = d.country AND t.hs_code = d.hs_code
    WHERE d.unit_cost_usd IS NOT NULL
    GROUP BY d.supplier_id, d.supplier_name, d.country
),
figures AS (
    SELECT *, on_time / n::DOUBLE AS r, defects / n::DOUBLE AS d,
           CASE WHEN lead_n > 0 THEN lead_sum::DOUBLE / lead_n END AS lead_mean,
           CASE WHEN lead_n > 0 THEN sqrt(greatest((lead_n::HUGEINT * lead_sq - lead_sum * lead_sum)::DOUBLE
                / (lead_n::DOUBLE * lead_n::DOUBLE), 0)) END AS s,
           CASE WHEN base::DOUBLE <> 0 THEN (landed - base)::DOUBLE / base::DOUBLE END AS e
    FROM priced
),
scored AS (
    SELECT *, CASE WHEN s IS NOT NULL THEN printf('%.1f',
        0.30 * (1.0 - r) * 100.0 + 0.20 * least(s / 20.0 * 100.0, 100.0) + 0.25 * (e * 100.0) + 0.25 * (d * 100.0)
        )::DOUBLE END AS score
    FROM figures
)
SELECT supplier_id, supplier_name, country,
       printf('%.1f', 100.0 * r)::DOUBLE AS on_time_pct,
       printf('%.1f', lead_mean)::DOUBLE AS avg_lead_time_days,
       printf('%.1f', s)::DOUBLE AS lead_time_stdev_days,
       CAST(round_even(base, 2) AS DECIMAL(38,2)) AS base_spend,
       CAST(round_even(landed, 2) AS DECIMAL(38,2)) AS landed_spend,
       printf('%.1f', 100.0 * e)::DOUBLE AS tariff_exposure_pct,
       printf('%.1f', 100.0 * d)::DOUBLE AS defect_rate_pct,
       score AS composite_risk_score,
       CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
FROM scored ORDER BY composite_risk_score, supplier_id
"""

MEASURES_BY_COUNTRY_CATEGORY_SQL = _CLEAN_CTE + _DELIVERED_KNOWN_CTE + """,
grouped AS (
    SELECT country, product_category, count(*) AS n,
           coalesce(sum(base_spend_usd), 0) AS base, coalesce(sum(landed_spend_usd), 0) AS landed,
           count(*) FILTER (WHERE on_time_flag = 1) AS on_time,
           count(*) FILTER (WHERE defect_flag = 'Y') AS defects,
           sum(lead_time_days::HUGEINT) AS lead_sum, sum(lead_time_days::HUGEINT * lead_time_days) AS lead_sq,
           sum(customs_clearance_days::HUGEINT) AS customs
    FROM delivered GROUP BY country, product_category
),
figures AS (
    SELECT *, on_time / n::DOUBLE AS r, defects / n::DOUBLE AS f,
           CASE WHEN base > 0 THEN (landed - base)::DOUBLE / base::DOUBLE ELSE 0.0 END AS e,
           sqrt(greatest((n::HUGEINT * lead_sq - lead_sum * lead_sum)::DOUBLE / (n::DOUBLE * n::DOUBLE), 0)) AS s
    FROM grouped
),
scored AS (
    SELECT *, printf('%.1f', 0.30 * ((1.0 - r) * 100.0) + 0.20 * least(s / 20.0 * 100.0, 100.0)
                          + 0.25 * (e * 100.0) + 0.25 * (f * 100.0))::DOUBLE AS score
    FROM figures
)
SELECT country, product_category, n::BIGINT AS delivered_pos,
       CAST(base AS DECIMAL(38,6)) AS base_spend, CAST(landed AS DECIMAL(38,6)) AS landed_spend,
       CAST(landed - base AS DECIMAL(38,6)) AS tariff_dollars, e AS tariff_exposure,
       r AS on_time_rate, f AS defect_rate, lead_sum::DOUBLE / n AS avg_lead_time_days, s AS lead_time_stdev_days,
       customs::DOUBLE / n AS avg_customs_days, score AS composite_risk_score,
       CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
FROM scored
"""

SUPPLIER_MONTHLY_TREND_SQL = _CLEAN_CTE + """monthly AS (
    SELECT supplier_id, date_trunc('month', actual_delivery_date) AS m, count(*) AS n,
           count(*) FILTER (WHERE on_time_flag = 1) AS on_time
    FROM clean WHERE po_status = 'Delivered' AND actual_delivery_date IS NOT NULL
    GROUP BY supplier_id, date_trunc('month', actual_delivery_date)
)
SELECT supplier_id, strftime(m, '%Y-%m') AS delivery_month, n::BIGINT AS delivered_pos, on_time::BIGINT AS on_time_pos,
       on_time / n::DOUBLE AS on_time_rate,
       sum(on_time) OVER w / sum(n) OVER w AS trailing_3m_rate
FROM monthly
WINDOW w AS (PARTITION BY supplier_id ORDER BY year(m) * 12 + month(m) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
