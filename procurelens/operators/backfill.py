"""Month-end cumulative scorecards for every month of the order history.

Instead of re-scoring the whole feed once per month, POs are aggregated once
per (supplier, order month) into additive sums, and a running sum per supplier
over the month spine gives every cut-off in one pass.  The lead-time deviation
comes from the running count, sum and sum of squares, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import DEFAULT_CONFIG, ScorecardConfig
from procurelens.functions.kpis import composite_score, is_delivered, population_stdev, rag_status, share
from procurelens.functions.rounding import round_exact
from procurelens.operators.cleaning import CLEAN_ORDERS_SQL
from procurelens.session import checkpoint_root

_SUMS = ["orders", "delivered", "on_time", "defects", "lead_sum", "lead_sum_sq", "base", "landed"]


def _month_sums(clean: DataFrame, **months: Column) -> DataFrame:
    """Additive sums over clean POs by supplier and the given months, checkpointed to the shared folder.

    Everything after it reads these few rows instead of cleaning again.
    """
    delivered = is_delivered()
    lead = F.col("lead_time_days").cast("long")
    checkpoint_root(clean.sparkSession)
    return clean.groupBy("supplier_id", *[month.alias(name) for name, month in months.items()]).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (F.col("on_time_flag") == 1)).alias("on_time"),
        F.count_if(delivered & (F.col("defect_flag") == "Y")).alias("defects"),
        F.sum(F.when(delivered, lead)).alias("lead_sum"),
        F.sum(F.when(delivered, lead * lead)).alias("lead_sum_sq"),
        F.sum(F.when(delivered, F.col("base_spend_usd"))).alias("base"),
        F.sum(F.when(delivered, F.col("landed_spend_usd"))).alias("landed"),
    ).checkpoint()


def _months(sums: DataFrame, column: str) -> Column:
    """All months from the first to the last one in ``column``; none without orders."""
    first, last = sums.agg(F.min(column), F.max(column)).first()
    if first is None:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))


def _running_scorecards(per_month: DataFrame, suppliers: DataFrame, months: Column, config: ScorecardConfig) -> DataFrame:
    """Scorecards over all sums up to each month's end: one row for each month and master supplier."""
    spine = suppliers.select("supplier_id", F.explode(months).alias("month"))
    joined = spine.join(per_month, ["supplier_id", "month"], "left")
    so_far = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = joined.select(
        "supplier_id",
        "month",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _SUMS],
    )
    n = F.col("delivered")
    tariff = F.col("landed") - F.col("base")
    figures = running.select(
        F.date_format("month", "yyyy-MM").alias("as_of_month"),
        "supplier_id",
        "orders",
        n.cast("long").alias("delivered_pos"),
        share(F.col("on_time"), n).alias("r"),
        share(F.col("defects"), n).alias("f"),
        population_stdev(n, F.col("lead_sum"), F.col("lead_sum_sq")).alias("s"),
        share(tariff, F.col("base")).alias("e"),
    )
    score = round_exact(
        composite_score(
            F.col("r"), F.col("s"), F.col("e"), F.col("f"), config.weights, config.lead_time_stdev_cap_days
        ),
        1,
    )
    return figures.select(
        "as_of_month",
        "supplier_id",
        "orders",
        "delivered_pos",
        round_exact("r", 4).alias("on_time_rate"),
        round_exact("e", 4).alias("tariff_exposure_pct"),
        round_exact("f", 4).alias("defect_rate_pct"),
        score.alias("composite_risk_score"),
        rag_status(score, config.tiers).alias("rag_status"),
    )


def monthly_cumulative_scorecards(
    clean: DataFrame, suppliers: DataFrame, config: ScorecardConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per (as_of_month, master supplier) with the scorecard as of that month's end."""
    sums = _month_sums(clean, month=F.trunc("po_date", "month"))
    return _running_scorecards(sums, suppliers, _months(sums, "month"), config).drop("orders")


def score_restatements(clean: DataFrame, suppliers: DataFrame, config: ScorecardConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-end scores that orders which landed after the month's end changed later.

    ``clean`` holds clean POs with the ``loaded_at`` of their kept submission.  An order
    counts in the restated score from its order month on, and in the reported one from the later of its order month and
    its landing month on, so both are running sums over the same few rows.
    """
    ordered, landed = F.trunc("po_date", "month"), F.trunc(F.col("loaded_at").cast("date"), "month")
    sums = _month_sums(clean, month=ordered, known=F.greatest(ordered, landed))
    months = _months(sums, "month")

    def scores(column: str, prefix: str) -> DataFrame:
        per_month = sums.groupBy("supplier_id", F.col(column).alias("month")).agg(*[F.sum(c).alias(c) for c in _SUMS])
        cards = _running_scorecards(per_month, suppliers, months, config)
        return cards.select(
            "as_of_month", "supplier_id", F.col("orders").alias(f"{prefix}_pos"),
            F.col("composite_risk_score").alias(f"{prefix}_score"), F.col("rag_status").alias(f"{prefix}_rag"),
        )

    both = scores("known", "reported").join(scores("month", "restated"), ["as_of_month", "supplier_id"])
    return both.where("reported_score <> restated_score").select(
        "as_of_month", "supplier_id", (F.col("restated_pos") - F.col("reported_pos")).cast("long").alias("late_pos"),
        "reported_score", "restated_score", "reported_rag", "restated_rag",
    )


# Reference SQL (DuckDB): both scorecards recomputed from the orders for every month.
SCORE_RESTATEMENTS_SQL = "WITH clean AS (" + CLEAN_ORDERS_SQL + """),
orders AS (SELECT c.*, p.loaded_at FROM clean c JOIN purchase_orders p USING (ingest_seq)),
months AS (
    SELECT unnest(generate_series(min(date_trunc('month', po_date)), max(date_trunc('month', po_date)), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS ends
    FROM orders
),
sides AS (SELECT ends, supplier_id, late FROM months, suppliers, (VALUES (false), (true)) AS v(late)),
figures AS (
    SELECT s.ends, s.supplier_id, s.late, count(o.po_id) AS orders, count(*) FILTER (WHERE o.po_status = 'Delivered') AS n,
           count(*) FILTER (WHERE o.on_time_flag = 1) AS on_time, count(*) FILTER (WHERE o.po_status = 'Delivered' AND o.defect_flag = 'Y') AS defects,
           coalesce(stddev_pop(o.lead_time_days) FILTER (WHERE o.po_status = 'Delivered'), 0) AS s,
           sum(o.base_spend_usd) FILTER (WHERE o.po_status = 'Delivered') AS base,
           sum(o.tariff_dollars) FILTER (WHERE o.po_status = 'Delivered') AS duty
    FROM sides s LEFT JOIN orders o ON o.supplier_id = s.supplier_id AND o.po_date < s.ends AND (s.late OR o.loaded_at < s.ends)
    GROUP BY s.ends, s.supplier_id, s.late
),
scored AS (
    SELECT *, printf('%.1f', 0.30 * ((1.0 - CASE WHEN n > 0 THEN on_time / n::DOUBLE ELSE 0 END) * 100.0)
                     + 0.20 * least(s / 20.0 * 100.0, 100.0)
                     + 0.25 * (CASE WHEN base > 0 THEN duty::DOUBLE / base::DOUBLE ELSE 0 END * 100.0)
                     + 0.25 * (CASE WHEN n > 0 THEN defects / n::DOUBLE ELSE 0 END * 100.0))::DOUBLE AS score
    FROM figures
)
SELECT strftime(r.ends - INTERVAL 1 DAY, '%Y-%m') AS as_of_month, r.supplier_id, (t.orders - r.orders)::BIGINT AS late_pos,
       r.score AS reported_score, t.score AS restated_score,
       CASE WHEN r.score >= 30 THEN 'Red' WHEN r.score >= 15 THEN 'Yellow' ELSE 'Green' END AS reported_rag,
       CASE WHEN t.score >= 30 THEN 'Red' WHEN t.score >= 15 THEN 'Yellow' ELSE 'Green' END AS restated_rag
FROM scored r JOIN scored t ON t.ends = r.ends AND t.supplier_id = r.supplier_id AND t.late AND NOT r.late
WHERE r.score <> t.score
"""
