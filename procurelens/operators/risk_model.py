"""Forward-looking risk: which open orders will arrive late, and future lead times.

``late_delivery_risk`` trains a logistic regression with Spark ML on delivered
POs ordered before a cut-off and scores open and in-transit POs.  Features are
only what is known when the order is placed: origin, region, category,
incoterm, freight mode, quantity, unit cost, the promised lead time and the
supplier's late rate in the training window.  The supplier rate is a smoothed
target encoding computed by one aggregation, so the feature width does not
grow with the number of suppliers.

``lead_time_forecast`` summarises each supplier's monthly mean lead time with
exponentially decaying weights and a damped weighted trend, all from per-month
sums; the 90th percentile of recent deliveries gives a safety-stock figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.kpis import is_delivered
from procurelens.session import checkpoint_root

CATEGORICAL = ["country", "region", "product_category", "incoterm", "freight_mode"]
NUMERIC = ["log_quantity", "log_unit_cost", "cost_missing", "promised_days", "supplier_late_rate"]
PRIOR_WEIGHT = 20.0


def _order_time_features(rows: DataFrame) -> DataFrame:
    cost = F.col("unit_cost_usd").cast("double")
    return rows.select(
        "po_id",
        "supplier_id",
        "po_status",
        "po_date",
        "on_time_flag",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.col("quantity").cast("double"), F.lit(0.0))).alias("log_quantity"),
        F.coalesce(F.log1p(F.greatest(cost, F.lit(0.0))), F.lit(0.0)).alias("log_unit_cost"),
        F.when(cost.isNull(), 1.0).otherwise(0.0).alias("cost_missing"),
        F.datediff("promised_delivery_date", "po_date").cast("double").alias("promised_days"),
    )


def late_delivery_risk(clean: DataFrame, train_before: dt.date = dt.date(2026, 1, 1), max_iter: int = 1000):
    """(scores, model, holdout): p_late for open and in-transit POs, the fitted pipeline,
    and delivered POs from ``train_before`` on, scored the same way with their labels."""
    # Fitting runs several passes (indexers, the target encoding, the solver);
    # checkpointing the narrow feature table to the shared folder keeps them
    # from re-running the cleaning each time.
    checkpoint_root(clean.sparkSession)
    features = _order_time_features(clean).checkpoint(eager=True)
    delivered = features.where(is_delivered())
    label = F.when(F.col("on_time_flag") == 0, 1.0).otherwise(0.0)
    training = delivered.where(F.col("po_date") < F.lit(train_before)).withColumn("label", label)
    overall = training.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    supplier_rate = training.groupBy("supplier_id").agg(
        ((F.sum("label") + F.lit(PRIOR_WEIGHT * overall)) / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))).alias(
            "supplier_late_rate"
        )
    )

    def encoded(df: DataFrame) -> DataFrame:
        return df.join(supplier_rate, "supplier_id", "left").withColumn(
            "supplier_late_rate", F.coalesce(F.col("supplier_late_rate"), F.lit(float(overall)))
        )

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL],
        outputCols=[f"{c}_vector" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vector" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = Pipeline(
        stages=[*indexers, encoder, assembler, LogisticRegression(maxIter=max_iter, regParam=0.001)]
    ).fit(encoded(training))

    def scored(df: DataFrame) -> DataFrame:
        return model.transform(encoded(df)).withColumn("p_late", vector_to_array("probability")[1])

    open_orders = features.where(F.col("po_status").isin("Open", "In Transit"))
    scores = scored(open_orders).select("po_id", "supplier_id", "p_late")
    holdout = scored(delivered.where(F.col("po_date") >= F.lit(train_before)).withColumn("label", label))
    return scores, model, holdout.select("po_id", "label", "p_late")


def lead_time_forecast(clean: DataFrame, decay: float = 0.7, damping: float = 0.5, recent_months: int = 6) -> DataFrame:
    """Mean and 90th-percentile lead time of each supplier for the month after the latest delivery of any supplier.

    A supplier's trend, damped, carries one month beyond its own last delivery; its forecast stays level from there on.
    """
    checkpoint_root(clean.sparkSession)
    delivered = clean.where(is_delivered() & F.col("actual_delivery_date").isNotNull())
    delivered = delivered.select("supplier_id", "actual_delivery_date", "lead_time_days").checkpoint()
    month_index = F.year("actual_delivery_date") * 12 + F.month("actual_delivery_date") - 1
    monthly = delivered.groupBy("supplier_id", month_index.alias("m")).agg(
        F.avg("lead_time_days").alias("x")
    )
    last = delivered.groupBy("supplier_id").agg(
        F.max(month_index).alias("last_m"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    weighted = monthly.join(last, "supplier_id").withColumns(
        {"age": (F.col("last_m") - F.col("m")).cast("double")}
    ).withColumn("w", F.pow(F.lit(decay), F.col("age")))
    t = -F.col("age")
    sums = weighted.groupBy("supplier_id", "last_m", "deliveries").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * t).alias("swt"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * t * t).alias("swtt"),
        F.sum(F.col("w") * t * F.col("x")).alias("swtx"),
    )
    level = F.col("swx") / F.col("sw")
    spread = F.col("sw") * F.col("swtt") - F.col("swt") * F.col("swt")
    slope = F.when(spread > 1e-9, (F.col("sw") * F.col("swtx") - F.col("swt") * F.col("swx")) / spread).otherwise(0.0)
    mean_t = F.col("swt") / F.col("sw")
    forecast = level + slope * (F.lit(1.0) - mean_t) * F.lit(damping)
    recent = delivered.join(last.select("supplier_id", "last_m"), "supplier_id").where(
        month_index > F.col("last_m") - recent_months
    ).groupBy("supplier_id").agg(F.percentile_approx("lead_time_days", 0.9, 10_000).alias("p90"))
    latest = delivered.agg(F.max(month_index)).first()[0]
    next_month = F.lit(None if latest is None else latest + 1).cast("int")
    return sums.join(recent, "supplier_id").select(
        "supplier_id",
        F.format_string("%04d-%02d", (next_month / 12).cast("int"), (next_month % 12 + 1).cast("int")).alias(
            "forecast_month"
        ),
        "history_months",
        "deliveries",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_lead_time_days"),
        F.col("p90").cast("int").alias("p90_recent_lead_time_days"),
        slope.alias("trend_days_per_month"),
    )
