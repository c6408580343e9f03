"""Jobs over a folder of procurement tables.

Each job takes ``(spark, source_dir)``, reads the tables it needs from
``<source_dir>/<table>.parquet`` and returns a lazy DataFrame; nothing runs
until the caller acts on it.  Jobs that write results live in
``procurelens.plans.runs``; streaming jobs in ``procurelens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.config import DEFAULT_CONFIG
from procurelens.operators import alternates, backfill, cleaning, estimates, quality, reports, risk_model, scorecard
from procurelens.sources.tables import read_inputs, read_table
from procurelens.sources.views import register_views


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def _clean_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read(spark, source_dir, "purchase_orders"),
        _read(spark, source_dir, "suppliers"),
        _read(spark, source_dir, "tariff_reference"),
    )


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean POs with supplier name and lookup flags, over the whole feed."""
    return cleaning.clean_order_rows(*_clean_inputs(spark, source_dir))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean, priced row per purchase order (the first submission of each po_id)."""
    return clean_rows(spark, source_dir).select(*cleaning.CLEAN_COLUMNS)


def _clean_and_suppliers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    orders, suppliers, tariffs = _clean_inputs(spark, source_dir)
    return cleaning.clean_orders(orders, suppliers, tariffs), suppliers


def supplier_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded per-supplier KPI figures for every master supplier."""
    return scorecard.supplier_figures(*_clean_and_suppliers(spark, source_dir))


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk scorecard of every master supplier, lowest risk first."""
    return scorecard.ranked(unordered_scorecard(spark, source_dir))


def unordered_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.supplier_scorecard(*_clean_and_suppliers(spark, source_dir))


def committed_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard whose spend, exposure and customs days cover POs of every status."""
    return scorecard.committed_scorecard(*_clean_and_suppliers(spark, source_dir))


# Reports over clean POs.


def on_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery percentage per supplier name, country and region, best first."""
    return reports.on_time_report(clean_rows(spark, source_dir))


def lead_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time mean and volatility per supplier name (measured deliveries only), most volatile first."""
    return reports.lead_time_report(clean_rows(spark, source_dir))


def landed_cost_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quoted against landed unit cost and total spend per supplier name over priced, duty-matched deliveries."""
    return reports.landed_cost_report(clean_rows(spark, source_dir))


def defect_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of deliveries flagged defective and defective units per supplier name, worst first."""
    return reports.defect_report(clean_rows(spark, source_dir), _read(spark, source_dir, "quality_defects"))


def priced_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk score over priced, duty-matched deliveries only, with percentages as in the SQL report."""
    return reports.priced_scorecard(clean_rows(spark, source_dir))


def measures_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard measures, score and tier per origin country and product category."""
    return reports.group_measures(clean_rows(spark, source_dir), ["country", "product_category"])


def measures_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, landed spend, duty and on-time rate at region, country and category subtotal levels."""
    return reports.measures_cube(clean_rows(spark, source_dir))


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline landed spend, duty, on-time rate and defect rate over all deliveries."""
    return reports.portfolio_kpis(clean_rows(spark, source_dir))


def spend_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's delivered landed spend split into base cost and duty."""
    return reports.spend_breakdown(unordered_scorecard(spark, source_dir))


def monthly_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean lead time per order month and supplier name."""
    return reports.monthly_lead_time(clean_rows(spark, source_dir))


def country_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect rate and mean customs clearance days per origin country."""
    return reports.country_quality(clean_rows(spark, source_dir))


def supplier_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate per supplier and delivery month with a trailing three-month rate."""
    return reports.supplier_monthly_trend(clean_rows(spark, source_dir))


def supplier_spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers ranked by delivered landed spend with share and cumulative share."""
    return reports.supplier_spend_concentration(supplier_figures(spark, source_dir))


def scorecard_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard rows plus a blended TOTAL row."""
    return reports.scorecard_totals(supplier_figures(spark, source_dir))


def risk_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's score as four driver penalties and weighted points."""
    return reports.risk_components(supplier_figures(spark, source_dir))


def ranked_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers from lowest to highest risk with headline figures and their position."""
    return reports.ranked_summary(unordered_scorecard(spark, source_dir))


def briefing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The executive briefing table as display text, lowest risk first."""
    return reports.briefing_rows(unordered_scorecard(spark, source_dir))


def tariff_exposure_by_country_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered spend and duty per origin country and HS code against the schedule rate."""
    return reports.tariff_exposure_by_country_code(clean_rows(spark, source_dir))


def untariffed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """POs of known suppliers priced duty-free because no schedule row matches."""
    return reports.untariffed_orders(clean_rows(spark, source_dir))


def weight_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores and tiers of every supplier under several weight sets."""
    return reports.weight_sensitivity(supplier_figures(spark, source_dir))


# Tariff scenarios.


# Snapshot history and alerts.


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "scorecard_history")


_ALERT_COLUMNS = ["supplier_id", "alert_type", "prior_metric", "current_metric", "message"]


# Data-quality audits.


def row_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value that breaks a not-null, enum, range or date rule."""
    return quality.row_rule_violations(read_inputs(spark, source_dir))


def scorecard_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard fields that are null, out of range or disagree with the tier."""
    return quality.scorecard_validation(unordered_scorecard(spark, source_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys in suppliers, duty schedule, scenarios and defect log."""
    return quality.key_violations(read_inputs(spark, source_dir))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """POs and defect rows whose supplier or PO does not exist."""
    return quality.orphan_rows(
        _read(spark, source_dir, "purchase_orders"),
        _read(spark, source_dir, "suppliers"),
        _read(spark, source_dir, "quality_defects"),
    )


def duplicate_po_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO ids submitted more than once."""
    return quality.duplicate_po_ids(_read(spark, source_dir, "purchase_orders"))


def missing_cost_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw PO rows without a unit cost."""
    return quality.missing_cost_count(_read(spark, source_dir, "purchase_orders"))


def distinct_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of incoterm, freight mode and product category."""
    return quality.distinct_spellings(_read(spark, source_dir, "purchase_orders"))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, duplicate, missing-cost, in-transit, clean and delivered counts."""
    return quality.cleaning_audit(_read(spark, source_dir, "purchase_orders"))


def quality_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six data-quality checks on the raw feed."""
    return quality.quality_log(_read(spark, source_dir, "purchase_orders"))


def resubmission_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """PO ids whose repeated submissions disagree."""
    return quality.resubmission_conflicts(_read(spark, source_dir, "purchase_orders"))


def defect_log_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect flags without log rows and log rows without a flag."""
    return quality.defect_log_reconciliation(
        clean_orders(spark, source_dir), _read(spark, source_dir, "quality_defects")
    )


def supplier_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier names held by several supplier ids."""
    return quality.supplier_name_collisions(_read(spark, source_dir, "suppliers"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """POs whose first submission landed more than 14 days after the order date."""
    return quality.late_arrivals(_read(spark, source_dir, "purchase_orders"))


def deduplicated_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw POs cut to the first submission per po_id, registered with the inputs as SQL views."""
    register_views(spark, read_inputs(spark, source_dir))
    return spark.table("clean_purchase_orders")


# Estimates and samples.


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per supplier."""
    return estimates.approx_lead_time_quantiles(clean_rows(spark, source_dir))


def approx_distinct_pos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct PO ids per supplier and order month."""
    return estimates.approx_distinct_pos(_read(spark, source_dir, "purchase_orders"))


def audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample of clean POs per supplier."""
    return estimates.audit_sample(clean_orders(spark, source_dir), fraction, seed).select(
        "po_id", "supplier_id", "po_status", "landed_spend_usd"
    )


def tariff_rate_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duty-schedule rows whose effective rate differs from the sum of its components."""
    return quality.tariff_rate_consistency(_read(spark, source_dir, "tariff_reference"))


# Forward-looking risk.


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each open or in-transit PO arrives late (model trained on 2025 and earlier)."""
    scores, _, _ = risk_model.late_delivery_risk(clean_orders(spark, source_dir))
    return scores


def lead_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-month mean and 90th-percentile lead time per supplier."""
    return risk_model.lead_time_forecast(clean_orders(spark, source_dir))


def alternate_suppliers(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` Green suppliers for every product code that a Red supplier delivers, cheapest first."""
    clean, suppliers = _clean_and_suppliers(spark, source_dir)
    return alternates.alternate_suppliers(clean, scorecard.supplier_scorecard(clean, suppliers), k)


def score_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end risk scores that orders landing after the month's end changed."""
    return backfill.score_restatements(clean_rows(spark, source_dir), _read(spark, source_dir, "suppliers"))
