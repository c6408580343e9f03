"""Jobs that store their results: ingest, full refresh, monthly refresh, exports.

Every job writes under a target folder on the cluster's shared storage (by
default a new run folder under ``spark.checkpoint.dir``) through committed
parts, so outputs are replaced or appended atomically and a stopped run leaves
the previous outputs readable and unchanged.  Each job returns what it stored,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.config import DEFAULT_CONFIG, ScorecardConfig
from procurelens.operators import cleaning, history, quality, scenarios, scorecard
from procurelens.operators.backfill import monthly_cumulative_scorecards
from procurelens.plans.merge import CLEAN_TABLE, CleanOrderStore
from procurelens.schemas import INPUT_TABLES
from procurelens.session import run_folder
from procurelens.sources.history_store import SnapshotHistory, read_json_history
from procurelens.sources.ingest import load_raw_inputs
from procurelens.sources.store import PartStore, run_id
from procurelens.sources.tables import read_table

EXPORT_DATE_FORMAT = "yyyy-MM-dd"


def _target(spark: SparkSession, target: str | None, job: str) -> str:
    return target if target else run_folder(spark, job)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_tables(store: PartStore, tables: dict[str, DataFrame], part: str, attempt: str) -> None:
    for name in INPUT_TABLES:
        store.write(tables[name], name, part, attempt)


def row_counts(store: PartStore, names, part: str) -> DataFrame:
    counts = [store.read(name, [part]).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in names]
    combined = counts[0]
    for more in counts[1:]:
        combined = combined.unionByName(more)
    return combined


def raw_ingest(spark: SparkSession, source_dir: str, target: str | None = None, fmt: str | None = None) -> DataFrame:
    """Check and store the five raw inputs as typed tables; row counts per stored table.

    Nothing is cleaned: repeats, untrimmed text and text dates are kept, and
    purchase orders keep their feed order in ``ingest_seq``.
    """
    store = PartStore(spark, _target(spark, target, "raw_ingest"))
    tables = load_raw_inputs(spark, source_dir, fmt)
    part, attempt = run_id(), store.new_attempt()
    ingest_tables(store, tables, part, attempt)
    store.commit(part, attempt)
    return row_counts(store, INPUT_TABLES, part)


def clean_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Clean the whole feed into the stored clean PO table and return it.

    The job stops if suppliers or the duty schedule repeat a key.
    """
    store = PartStore(spark, _target(spark, target, "clean_orders"))
    clean = cleaning.clean_orders(
        read_table(spark, source_dir, "purchase_orders"),
        read_table(spark, source_dir, "suppliers"),
        read_table(spark, source_dir, "tariff_reference"),
    )
    part, attempt = run_id(), store.new_attempt()
    store.write(clean, CLEAN_TABLE, part, attempt)
    store.commit(part, attempt)
    return store.read(CLEAN_TABLE, [part])


def flat_export_rows(clean: DataFrame) -> DataFrame:
    """Clean POs with text dates (empty when null) and the order month, money unrounded."""
    dates = ("po_date", "promised_delivery_date", "actual_delivery_date")
    columns = []
    for name in clean.columns:
        if name in dates:
            columns.append(F.date_format(name, EXPORT_DATE_FORMAT).alias(name))
        else:
            columns.append(F.col(name))
    columns.append(F.date_format("po_date", "yyyy-MM").alias("po_year_month"))
    return clean.select(*columns)


EXPORT_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": ""}


def list_export(store: PartStore, part: str, attempt: str) -> None:
    """Add a stored export to ``bi_export_list``, where BI tools find its folder; the greatest ``export`` is current."""
    row = store.spark.createDataFrame([(part, store.part_path("bi_export", part, attempt))], "export string, folder string")
    row.coalesce(1).write.mode("append").option("header", "true").csv(f"{store.root}/bi_export_list")


def read_export(store: PartStore, part: str) -> DataFrame:
    rows = store.read("bi_export", [part], fmt="csv", header="true")
    return rows.select(
        "po_id",
        "supplier_id",
        "po_date",
        "actual_delivery_date",
        "po_year_month",
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        "landed_spend_usd",
    )


def bi_flat_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean PO table as CSV with a header for BI tools; rows read back.

    A new export takes the place of the previous one at the head of ``bi_export_list``.
    """
    store = PartStore(spark, _target(spark, target, "bi_flat_export"))
    clean = cleaning.clean_orders(
        read_table(spark, source_dir, "purchase_orders"),
        read_table(spark, source_dir, "suppliers"),
        read_table(spark, source_dir, "tariff_reference"),
    )
    part, attempt = run_id(), store.new_attempt()
    store.write(flat_export_rows(clean), "bi_export", part, attempt, fmt="csv", **EXPORT_OPTIONS)
    store.commit(part, attempt)
    list_export(store, part, attempt)
    return read_export(store, part)


REFRESH_COLUMNS = [
    "supplier_id",
    "supplier_name",
    "delivered_pos",
    "on_time_rate",
    "total_landed_spend",
    "composite_risk_score",
    "rag_status",
]


def scorecard_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    config: ScorecardConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The full batch run from raw inputs to every stored output.

    Each step reads the previous step's stored output, so every written table
    equals its own query over the same inputs.  One commit marker publishes
    the whole run; until then readers keep seeing the previous run.
    """
    store = PartStore(spark, _target(spark, target, "scorecard_refresh"))
    tables = load_raw_inputs(spark, source_dir)
    part, attempt = run_id(), store.new_attempt()
    ingest_tables(store, tables, part, attempt)

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(store.part_path(name, part, attempt))

    clean = cleaning.clean_orders(stored("purchase_orders"), stored("suppliers"), stored("tariff_reference"))
    store.write(clean, CLEAN_TABLE, part, attempt)
    card = scorecard.supplier_scorecard(stored(CLEAN_TABLE), stored("suppliers"), config)
    store.write(card, "scorecard", part, attempt)
    impact = scenarios.scenario_impact(stored("scorecard"), stored("tariff_scenarios"), config)
    store.write(impact, "scenario_impact", part, attempt)
    store.write(scenarios.scenario_matrix(stored("scenario_impact")), "scenario_matrix", part, attempt)
    store.write(quality.cleaning_audit(stored("purchase_orders")), "cleaning_audit", part, attempt)
    store.write(flat_export_rows(stored(CLEAN_TABLE)), "bi_export", part, attempt, fmt="csv", **EXPORT_OPTIONS)
    store.commit(part, attempt)
    list_export(store, part, attempt)
    return store.read("scorecard", [part]).select(*REFRESH_COLUMNS).orderBy("composite_risk_score", "supplier_id")


def _seeded_history(spark: SparkSession, source_dir: str, root: str) -> SnapshotHistory:
    snapshots = SnapshotHistory(spark, root)
    if snapshots.latest_seq() == 0:
        try:
            given = read_table(spark, source_dir, "scorecard_history")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            given = read_json_history(spark, f"{source_dir.rstrip('/')}/scorecard_history.json")  # none in the first month
        snapshots.import_history(given)
    return snapshots


def history_import(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Take ``scorecard_history.json`` (a document or a folder of them) into the stored history of the monthly run; the history after it.

    Nothing is stored if a document can't be read.
    """
    snapshots = SnapshotHistory(spark, f"{_target(spark, target, 'history_import')}/history")
    snapshots.import_history(read_json_history(spark, f"{source_dir.rstrip('/')}/scorecard_history.json"))
    return snapshots.read()


def _current_scorecard(spark: SparkSession, source_dir: str, config: ScorecardConfig) -> DataFrame:
    clean = cleaning.clean_orders(
        read_table(spark, source_dir, "purchase_orders"),
        read_table(spark, source_dir, "suppliers"),
        read_table(spark, source_dir, "tariff_reference"),
    )
    return scorecard.supplier_scorecard(clean, read_table(spark, source_dir, "suppliers"), config)


def snapshot_append(
    spark: SparkSession,
    source_dir: str,
    tag: str | None = None,
    recorded_at: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the current scorecard to the snapshot history; the history after the append.

    The stored history starts as a copy of ``scorecard_history``.
    """
    recorded_at = recorded_at or _now()
    tag = tag or recorded_at.strftime("%Y-%m")
    snapshots = _seeded_history(spark, source_dir, _target(spark, target, "snapshot_history"))
    snapshots.append(_current_scorecard(spark, source_dir, DEFAULT_CONFIG), tag, recorded_at)
    return snapshots.read()


def monthly_refresh_alerts(
    spark: SparkSession,
    source_dir: str,
    tag: str | None = None,
    recorded_at: dt.datetime | None = None,
    target: str | None = None,
    config: ScorecardConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Monthly run: score, compare with the latest stored snapshot, alert, then append.

    The prior snapshot is the one before the new one's number.  The new snapshot
    is staged first, the alerts are computed from the staged rows and stored
    beside them, and one marker publishes both.  If another run has taken the number
    meanwhile, its snapshot becomes the prior one and this one the next.
    """
    recorded_at = recorded_at or _now()
    tag = tag or recorded_at.strftime("%Y-%m")
    root = _target(spark, target, "monthly_refresh")
    snapshots = _seeded_history(spark, source_dir, f"{root}/history")
    card = _current_scorecard(spark, source_dir, config)
    while True:
        seq, attempt = snapshots.stage(card, tag, recorded_at)
        card = pair = snapshots.staged(seq, attempt)
        if seq > 1:
            pair = snapshots.snapshot(seq - 1).unionByName(pair)
        snapshots.store.write(history.alert_feed(pair, config.alerts), "alerts", f"{seq:010d}", attempt)
        if snapshots.publish(seq, attempt):
            return snapshots.store.read("alerts", [f"{seq:010d}"])


BACKFILL_COLUMNS = [
    "as_of_month",
    "supplier_id",
    "delivered_pos",
    "on_time_rate",
    "tariff_exposure_pct",
    "defect_rate_pct",
    "composite_risk_score",
    "rag_status",
]


def snapshot_backfill(
    spark: SparkSession, source_dir: str, target: str | None = None, config: ScorecardConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Month-end cumulative scorecards for every month of the order history.

    All months are computed in one pass and written by one job as one snapshot
    per month; one marker publishes them together, in month order.
    """
    clean = cleaning.clean_orders(
        read_table(spark, source_dir, "purchase_orders"),
        read_table(spark, source_dir, "suppliers"),
        read_table(spark, source_dir, "tariff_reference"),
    )
    cards = monthly_cumulative_scorecards(clean, read_table(spark, source_dir, "suppliers"), config)
    store = PartStore(spark, _target(spark, target, "snapshot_backfill"))
    run, attempt = run_id(), store.new_attempt()
    rows = cards.select(*BACKFILL_COLUMNS).repartition("as_of_month", F.expr("pmod(hash(supplier_id), 16)"))
    months = store.write_parts(rows, "monthly_snapshots", F.concat(F.lit(f"{run}-"), "as_of_month"), attempt)
    if not months:  # no dated orders yet
        return spark.createDataFrame([], rows.schema)
    store.commit_in_order(months, attempt)
    return store.read("monthly_snapshots", months)


def _next_start(start: dt.datetime, unit: str) -> dt.datetime:
    if unit == "year":
        return start.replace(year=start.year + 1)
    if unit == "month":
        return start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
    if unit == "week":
        return start + dt.timedelta(days=7)
    return start + dt.timedelta(days=1)


def landing_batches(purchase_orders: DataFrame, unit: str) -> list[tuple[int, dt.datetime, dt.datetime]]:
    """(latest loaded_at in microseconds, start, end) of the landing windows that hold rows, in landing order.

    Only one row per window reaches the driver.
    """
    if unit not in ("year", "month", "week", "day"):
        raise ValueError(f"unsupported batch unit: {unit}")
    truncated = F.date_trunc(unit, F.col("loaded_at"))
    windows = purchase_orders.groupBy(truncated.alias("start")).agg(F.unix_micros(F.max("loaded_at").cast("timestamp")).alias("latest"))
    return [(r["latest"], r["start"], _next_start(r["start"], unit)) for r in windows.orderBy("start").collect()]


MERGE_COLUMNS = [
    "po_id",
    "supplier_id",
    "po_status",
    "ingest_seq",
    "lead_time_days",
    "on_time_flag",
    "base_effective_rate",
    "landed_spend_usd",
]


def incremental_order_merge(
    spark: SparkSession, source_dir: str, batch_unit: str = "year", target: str | None = None
) -> DataFrame:
    """Merge the feed into the stored clean PO table batch by batch of landing time.

    A run takes everything that landed at or after the latest merged landing
    time, so rows that arrive later in a window are merged whatever the window's size.
    """
    purchase_orders = read_table(spark, source_dir, "purchase_orders")
    suppliers = read_table(spark, source_dir, "suppliers")
    tariffs = read_table(spark, source_dir, "tariff_reference")
    merged = CleanOrderStore(spark, _target(spark, target, "incremental_order_merge"))
    until = merged.merged_until()
    if until is not None:
        purchase_orders = purchase_orders.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(until)))
    for latest, start, end in landing_batches(purchase_orders, batch_unit):
        batch = purchase_orders.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        merged.merge_landed(batch, latest, suppliers, tariffs)
    return merged.read().select(*MERGE_COLUMNS)


# Reference SQL (DuckDB) for what the stored jobs return.
RAW_INGEST_SQL = """
SELECT 'suppliers' AS table_name, count(*)::BIGINT AS row_count FROM suppliers
UNION ALL SELECT 'tariff_reference', count(*)::BIGINT FROM tariff_reference
UNION ALL SELECT 'tariff_scenarios', count(*)::BIGINT FROM tariff_scenarios
UNION ALL SELECT 'purchase_orders', count(*)::BIGINT FROM purchase_orders
UNION ALL SELECT 'quality_defects', count(*)::BIGINT FROM quality_defects
"""

INCREMENTAL_ORDER_MERGE_SQL = "WITH clean AS (" + cleaning.CLEAN_ORDERS_SQL + """)
SELECT po_id, supplier_id, po_status, ingest_seq, lead_time_days, on_time_flag, base_effective_rate, landed_spend_usd
FROM clean
"""

BI_FLAT_EXPORT_SQL = "WITH clean AS (" + cleaning.CLEAN_ORDERS_SQL + """)
SELECT po_id, supplier_id, strftime(po_date, '%Y-%m-%d') AS po_date,
       strftime(actual_delivery_date, '%Y-%m-%d') AS actual_delivery_date,
       strftime(po_date, '%Y-%m') AS po_year_month, lead_time_days,
       CAST(landed_spend_usd AS VARCHAR) AS landed_spend_usd
FROM clean
"""

SNAPSHOT_BACKFILL_SQL = "WITH clean AS (" + cleaning.CLEAN_ORDERS_SQL + """),
per_month AS (
    SELECT supplier_id, date_trunc('month', po_date) AS month,
           count(*) FILTER (WHERE po_status = 'Delivered') AS delivered,
           count(*) FILTER (WHERE po_status = 'Delivered' AND on_time_flag = 1) AS on_time,
           count(*) FILTER (WHERE po_status = 'Delivered' AND defect_flag = 'Y') AS defects,
           sum(lead_time_days::HUGEINT) FILTER (WHERE po_status = 'Delivered') AS lead_sum,
           sum(lead_time_days::HUGEINT * lead_time_days) FILTER (WHERE po_status = 'Delivered') AS lead_sq,
           sum(base_spend_usd) FILTER (WHERE po_status = 'Delivered') AS base,
           sum(landed_spend_usd) FILTER (WHERE po_status = 'Delivered') AS landed
    FROM clean GROUP BY supplier_id, date_trunc('month', po_date)
),
months AS (
    SELECT unnest(generate_series(min(date_trunc('month', po_date)), max(date_trunc('month', po_date)),
                                  INTERVAL 1 MONTH)) AS month
    FROM clean
),
spine AS (SELECT s.supplier_id, m.month FROM suppliers s CROSS JOIN months m),
running AS (
    SELECT sp.supplier_id, sp.month,
           coalesce(sum(p.delivered) OVER w, 0) AS n, coalesce(sum(p.on_time) OVER w, 0) AS on_time,
           coalesce(sum(p.defects) OVER w, 0) AS defects, coalesce(sum(p.lead_sum) OVER w, 0) AS lead_sum,
           coalesce(sum(p.lead_sq) OVER w, 0) AS lead_sq, coalesce(sum(p.base) OVER w, 0) AS base,
           coalesce(sum(p.landed) OVER w, 0) AS landed
    FROM spine sp LEFT JOIN per_month p ON p.supplier_id = sp.supplier_id AND p.month = sp.month
    WINDOW w AS (PARTITION BY sp.supplier_id ORDER BY sp.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
figures AS (
    SELECT *, CASE WHEN n > 0 THEN on_time / n::DOUBLE ELSE 0.0 END AS r,
           CASE WHEN n > 0 THEN defects / n::DOUBLE ELSE 0.0 END AS f,
           CASE WHEN n > 0 THEN sqrt(greatest((n::HUGEINT * lead_sq - lead_sum * lead_sum)::DOUBLE
                / (n::DOUBLE * n::DOUBLE), 0)) ELSE 0.0 END AS s,
           CASE WHEN base > 0 THEN (landed - base)::DOUBLE / base::DOUBLE ELSE 0.0 END AS e
    FROM running
),
scored AS (
    SELECT *, printf('%.1f', 0.30 * ((1.0 - r) * 100.0) + 0.20 * least(s / 20.0 * 100.0, 100.0)
                          + 0.25 * (e * 100.0) + 0.25 * (f * 100.0))::DOUBLE AS score
    FROM figures
)
SELECT strftime(month, '%Y-%m') AS as_of_month, supplier_id, n::BIGINT AS delivered_pos,
       printf('%.4f', r)::DOUBLE AS on_time_rate, printf('%.4f', e)::DOUBLE AS tariff_exposure_pct,
       printf('%.4f', f)::DOUBLE AS defect_rate_pct, score AS composite_risk_score,
       CASE WHEN score >= 30 THEN 'Red' WHEN score >= 15 THEN 'Yellow' ELSE 'Green' END AS rag_status
FROM scored
"""

SCORECARD_REFRESH_SQL = "WITH card AS (" + scorecard.SUPPLIER_SCORECARD_SQL + """)
SELECT supplier_id, supplier_name, delivered_pos, on_time_rate, total_landed_spend, composite_risk_score, rag_status
FROM card ORDER BY composite_risk_score, supplier_id
"""
