"""Data-quality audits of the raw feed, the dimensions and the scorecard.

Each audit is one distributed job over whole tables: rules become an array of
optional findings per row that is exploded, so any number of rules costs one
scan; key and reference checks are aggregations and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import DEFAULT_CONFIG, ScorecardConfig
from procurelens.functions.text import strip_whitespace, title_case
from procurelens.operators.cleaning import CLEAN_ORDERS_SQL, DATE_FORMAT, first_submission_flag
from procurelens.operators.reports import defect_units_per_po

# Allowed values of the enumerated columns, exactly as stored.
REGIONS = ["Domestic", "Nearshore", "Offshore"]
USMCA_VALUES = ["Y", "N", "N/A"]
ADJUSTMENT_TYPES = ["Additive", "Absolute"]
DEFECT_FLAGS = ["Y", "N"]
PO_STATUSES = ["Delivered", "In Transit", "Open", "Cancelled"]
RESOLUTIONS = ["Replaced", "Credited", "Returned", "Pending"]
RAG_TIERS = ["Red", "Yellow", "Green"]

# Columns that may be null in each input; every other declared column may not.
NULLABLE = {
    "suppliers": {"city"},
    "tariff_reference": set(),
    "tariff_scenarios": {"description"},
    "purchase_orders": {"unit_cost_usd", "incoterm", "freight_mode", "actual_delivery_date"},
    "quality_defects": set(),
}

DECLARED_COLUMNS = {
    "suppliers": [
        "supplier_id", "supplier_name", "country", "region", "city",
        "primary_category", "onboarded_date", "usmca_qualifying",
    ],
    "tariff_reference": [
        "country", "hs_code", "product_category", "base_mfn_rate", "section_301_rate",
        "section_122_surcharge", "usmca_qualifying", "base_effective_rate",
    ],
    "tariff_scenarios": ["scenario_name", "adjustment_type", "adjustment_value", "description"],
    "purchase_orders": [
        "po_id", "supplier_id", "product_category", "hs_code", "po_date", "quantity",
        "unit_cost_usd", "incoterm", "freight_mode", "promised_delivery_date",
        "actual_delivery_date", "customs_clearance_days", "defect_flag", "po_status",
    ],
    "quality_defects": [
        "defect_id", "po_id", "supplier_id", "defect_type", "defect_qty", "detected_date", "resolution",
    ],
}

RATE_COLUMNS = ["base_mfn_rate", "section_301_rate", "section_122_surcharge", "base_effective_rate"]


def _row_key(table: str) -> Column:
    if table == "suppliers":
        return F.col("supplier_id")
    if table == "tariff_reference":
        return F.concat_ws("|", F.col("country"), F.col("hs_code"))
    if table == "tariff_scenarios":
        return F.col("scenario_name")
    if table == "purchase_orders":
        return F.col("ingest_seq").cast("string")
    return F.col("defect_id")


def _not_valid_date(c: Column) -> Column:
    return c.isNotNull() & F.try_to_date(c.cast("string"), DATE_FORMAT).isNull()


def _value_rules(table: str, present: set[str]) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for enum, range and type rules; null values never break them."""
    rules: list[tuple[str, str, Column]] = []

    def enum(column: str, allowed: list[str]) -> None:
        if column in present:
            rules.append((column, "enum", ~F.col(column).isin(allowed)))

    def at_least(column: str, low: float, strict: bool) -> None:
        if column in present:
            broken = F.col(column) <= low if strict else F.col(column) < low
            rules.append((column, "range", broken))

    if table == "suppliers":
        enum("region", REGIONS)
        enum("usmca_qualifying", USMCA_VALUES)
    elif table == "tariff_reference":
        enum("usmca_qualifying", USMCA_VALUES)
        for column in RATE_COLUMNS:
            if column in present:
                rules.append((column, "range", (F.col(column) < 0) | (F.col(column) > 1)))
    elif table == "tariff_scenarios":
        enum("adjustment_type", ADJUSTMENT_TYPES)
    elif table == "purchase_orders":
        enum("defect_flag", DEFECT_FLAGS)
        enum("po_status", PO_STATUSES)
        at_least("quantity", 0, strict=True)
        at_least("unit_cost_usd", 0, strict=False)
        at_least("customs_clearance_days", 0, strict=False)
        for column in ("po_date", "promised_delivery_date"):
            if column in present:
                rules.append((column, "type", _not_valid_date(F.col(column))))
        if "actual_delivery_date" in present:
            actual = F.col("actual_delivery_date").cast("string")
            rules.append(("actual_delivery_date", "type", (actual != "") & _not_valid_date(actual)))
    elif table == "quality_defects":
        enum("resolution", RESOLUTIONS)
        at_least("defect_qty", 0, strict=True)
    return rules


def _findings(rules: list[tuple[str, str, Column]]) -> Column:
    items = [
        F.when(
            F.coalesce(broken, F.lit(False)),
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, broken in rules
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def table_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """Broken not-null, enum, range and type rules of one raw input table."""
    present = set(df.columns)
    rules = [
        (column, "not_null", F.col(column).isNull())
        for column in DECLARED_COLUMNS[table]
        if column not in NULLABLE[table]
    ]
    missing = [column for column, _, _ in rules if column not in present]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    rules += _value_rules(table, present)
    return df.select(
        F.lit(table).alias("table_name"), _row_key(table).alias("row_key"), F.inline(_findings(rules))
    )


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken declared rule in the five raw inputs, once per (table, row, column, rule)."""
    parts = [table_rule_violations(tables[name], name) for name in DECLARED_COLUMNS]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.distinct()


SCORECARD_COUNTS = ["delivered_pos", "in_transit_pos", "on_time_pos", "defect_pos"]
SCORECARD_FRACTIONS = ["on_time_rate", "tariff_exposure_pct", "defect_rate_pct"]


def scorecard_validation(scorecard: DataFrame, config: ScorecardConfig = DEFAULT_CONFIG) -> DataFrame:
    """Null, range, enum and tier-agreement problems in scorecard rows; empty when valid."""
    score = F.col("composite_risk_score")
    rules = [(c, "not_null", F.col(c).isNull()) for c in scorecard.columns]
    rules += [(c, "range", F.col(c) < 0) for c in SCORECARD_COUNTS]
    rules += [(c, "range", (F.col(c) < 0) | (F.col(c) > 1)) for c in SCORECARD_FRACTIONS]
    rules.append(("composite_risk_score", "range", (score < 0) | (score > 100)))
    rules += [(c, "range", F.col(c) < 0) for c in ("lead_time_stdev_days", "avg_customs_days")]
    rules.append(("rag_status", "enum", ~F.col("rag_status").isin(RAG_TIERS)))
    expected = (
        F.when(score >= config.tiers.red, "Red").when(score >= config.tiers.yellow, "Yellow").otherwise("Green")
    )
    rules.append(("rag_status", "tier", F.col("rag_status") != expected))
    return scorecard.select("supplier_id", F.inline(_findings(rules)))


KEY_COLUMNS = {
    "suppliers": ["supplier_id"],
    "tariff_reference": ["country", "hs_code"],
    "tariff_scenarios": ["scenario_name"],
    "quality_defects": ["defect_id"],
}


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by more than one row, exact repeats included."""
    parts = []
    for table, keys in KEY_COLUMNS.items():
        counted = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        value = F.concat_ws("|", *[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
        parts.append(counted.select(F.lit(table).alias("table_name"), value.alias("key_value"), "rows"))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def orphan_rows(purchase_orders: DataFrame, suppliers: DataFrame, defects: DataFrame) -> DataFrame:
    """POs and defect rows whose supplier or PO does not exist (anti-joins on exact text).

    A null reference is missing, not dangling, as with SQL foreign keys.
    """
    supplier_ids = suppliers.select("supplier_id")
    po_ids = purchase_orders.select("po_id").distinct()
    purchase_orders = purchase_orders.where(F.col("supplier_id").isNotNull())
    po_supplier = purchase_orders.join(supplier_ids, "supplier_id", "left_anti").select(
        F.lit("po_supplier").alias("relation"),
        F.col("ingest_seq").cast("string").alias("child_key"),
        F.col("supplier_id").alias("missing_value"),
    )
    defect_supplier = defects.where(F.col("supplier_id").isNotNull()).join(supplier_ids, "supplier_id", "left_anti").select(
        F.lit("defect_supplier").alias("relation"),
        F.col("defect_id").alias("child_key"),
        F.col("supplier_id").alias("missing_value"),
    )
    defect_po = defects.where(F.col("po_id").isNotNull()).join(po_ids, "po_id", "left_anti").select(
        F.lit("defect_po").alias("relation"),
        F.col("defect_id").alias("child_key"),
        F.col("po_id").alias("missing_value"),
    )
    return po_supplier.unionByName(defect_supplier).unionByName(defect_po).distinct()


def duplicate_po_ids(raw: DataFrame) -> DataFrame:
    """PO ids submitted more than once, with their row counts."""
    return raw.groupBy("po_id").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def missing_cost_count(raw: DataFrame) -> DataFrame:
    """Raw rows without a unit cost, repeats included."""
    return raw.agg(F.count_if(F.col("unit_cost_usd").isNull()).alias("missing_unit_cost_rows"))


def distinct_spellings(raw: DataFrame) -> DataFrame:
    """Every distinct raw spelling of incoterm, freight mode and product category (one scan)."""
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in ("incoterm", "freight_mode", "product_category")
        ]
    )
    return raw.select(F.inline(stacked)).distinct()


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Raw, duplicate, missing-cost, in-transit, clean and delivered counts in one pass.

    Clean POs are the first submissions, so their counts come from the same
    scan as the raw counts; the status test uses the normalized status.
    """
    flagged = first_submission_flag(raw)
    first = F.col("is_first_occurrence")
    normalized_status = title_case(strip_whitespace("po_status"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("raw_po_count"),
        F.count_if(first).alias("clean_po_count"),
        F.count_if(F.col("unit_cost_usd").isNull()).alias("missing_cost_count"),
        F.count_if(F.col("po_status") == "In Transit").alias("in_transit_count"),
        F.count_if(first & (normalized_status == "Delivered")).alias("delivered_count"),
    )
    return totals.select(
        "raw_po_count",
        "clean_po_count",
        (F.col("raw_po_count") - F.col("clean_po_count")).alias("duplicate_po_count"),
        "missing_cost_count",
        "in_transit_count",
        "delivered_count",
    )


def quality_log(raw: DataFrame) -> DataFrame:
    """Six checks on the raw feed as (check_name, result) rows."""
    incoterm = F.col("incoterm")
    totals = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("po_id").alias("unique_po_ids"),
        F.count_if(F.col("unit_cost_usd").isNull()).alias("blank_costs"),
        F.count_if(F.lower(F.col("po_status")) == "in transit").alias("in_transit"),
        F.count_if(incoterm.isNotNull() & (incoterm != F.upper(incoterm))).alias("incoterm_case_mismatch"),
    )
    checks = [
        ("total_rows", F.col("total_rows")),
        ("unique_po_ids", F.col("unique_po_ids")),
        ("duplicate_rows", F.col("total_rows") - F.col("unique_po_ids")),
        ("blank_costs", F.col("blank_costs")),
        ("in_transit", F.col("in_transit")),
        ("incoterm_case_mismatch", F.col("incoterm_case_mismatch")),
    ]
    rows = F.array(
        *[F.struct(F.lit(n).alias("check_name"), v.cast("long").alias("result")) for n, v in checks]
    )
    return totals.select(F.inline(rows))


SOURCE_COLUMNS = DECLARED_COLUMNS["purchase_orders"]


def resubmission_conflicts(raw: DataFrame) -> DataFrame:
    """PO ids whose repeated submissions disagree in any source column.

    Versions are distinct tuples of the 14 source columns, nulls equal to nulls.
    First and last values come from the smallest and largest ingest_seq.
    """
    version = F.struct(*[F.col(c) for c in SOURCE_COLUMNS])
    grouped = raw.groupBy("po_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(version).alias("versions"),
        F.min(F.struct("ingest_seq", "po_status", "unit_cost_usd")).alias("_first"),
        F.max(F.struct("ingest_seq", "po_status", "unit_cost_usd")).alias("_last"),
    )
    return grouped.where(F.col("versions") > 1).select(
        "po_id",
        "submissions",
        "versions",
        F.col("_first.po_status").alias("first_status"),
        F.col("_last.po_status").alias("last_status"),
        F.col("_first.unit_cost_usd").alias("first_cost"),
        F.col("_last.unit_cost_usd").alias("last_cost"),
    )


def defect_log_reconciliation(clean: DataFrame, defects: DataFrame) -> DataFrame:
    """Flagged POs without defect-log rows, and logged POs that are not flagged."""
    per_po = defect_units_per_po(defects)
    joined = clean.select("po_id", "supplier_id", "defect_flag").join(per_po, "po_id", "left")
    has_log = F.col("defect_rows").isNotNull()
    flagged = F.coalesce(F.col("defect_flag") == "Y", F.lit(False))
    issue = F.when(flagged & ~has_log, "flag_without_log").when(has_log & ~flagged, "log_without_flag")
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "po_id",
        "supplier_id",
        "defect_flag",
        F.coalesce(F.col("defect_rows"), F.lit(0)).cast("long").alias("defect_rows"),
        F.coalesce(F.col("defect_units"), F.lit(0)).cast("long").alias("defect_units"),
        "issue",
    )


def supplier_name_collisions(suppliers: DataFrame) -> DataFrame:
    """Supplier names held by two or more supplier ids, with the sorted id list."""
    pairs = suppliers.select("supplier_name", "supplier_id").distinct()
    grouped = pairs.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("suppliers"), F.collect_list("supplier_id").alias("_ids")
    )
    return grouped.where(F.col("suppliers") >= 2).select(
        "supplier_name", "suppliers", F.array_sort("_ids").alias("supplier_ids")
    )


def late_arrivals(raw: DataFrame, days: int = 14) -> DataFrame:
    """POs whose first submission landed more than ``days`` after the order date.

    days_late counts whole days from the order date's midnight to landing.
    """
    order = Window.partitionBy("po_id").orderBy("ingest_seq")
    first = (
        raw.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .withColumn("po_date", F.to_date(F.col("po_date").cast("string"), DATE_FORMAT))
    )
    midnight = F.col("po_date").cast("timestamp")
    elapsed = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(midnight)
    return first.where(elapsed > F.lit(days * 86_400_000_000)).select(
        "po_id",
        "supplier_id",
        "po_date",
        "loaded_at",
        F.floor(elapsed / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def tariff_rate_consistency(tariffs: DataFrame) -> DataFrame:
    """Schedule rows whose effective rate differs from the sum of its three component rates.

    Landed costs use the effective rate only, so a row that disagrees with its
    components prices every matching order at a rate nobody set.
    """
    components = F.col("base_mfn_rate") + F.col("section_301_rate") + F.col("section_122_surcharge")
    return tariffs.select(
        "country",
        "hs_code",
        "base_effective_rate",
        components.cast("decimal(7,4)").alias("component_sum"),
        (F.col("base_effective_rate") - components).cast("decimal(7,4)").alias("difference"),
    ).where(~F.col("difference").eqNullSafe(F.lit(0)) | F.col("difference").isNull())


# Reference SQL (DuckDB) over views named like the inputs.
DUPLICATE_PO_IDS_SQL = """
SELECT po_id, count(*)::BIGINT AS occurrences FROM purchase_orders GROUP BY po_id HAVING count(*) > 1
"""

MISSING_COST_COUNT_SQL = """
SELECT count(*) FILTER (WHERE unit_cost_usd IS NULL)::BIGINT AS missing_unit_cost_rows FROM purchase_orders
"""

DISTINCT_SPELLINGS_SQL = """
SELECT 'incoterm' AS column_name, incoterm AS value FROM purchase_orders
UNION SELECT 'freight_mode', freight_mode FROM purchase_orders
UNION SELECT 'product_category', product_category FROM purchase_orders
"""

CLEANING_AUDIT_SQL = "WITH clean AS (" + CLEAN_ORDERS_SQL + """),
raw_counts AS (
    SELECT count(*) AS n, count(DISTINCT po_id) AS ids,
           count(*) FILTER (WHERE unit_cost_usd IS NULL) AS missing,
           count(*) FILTER (WHERE po_status = 'In Transit') AS in_transit
    FROM purchase_orders
),
clean_counts AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE po_status = 'Delivered') AS delivered FROM clean
)
SELECT r.n::BIGINT AS raw_po_count, c.n::BIGINT AS clean_po_count, (r.n - r.ids)::BIGINT AS duplicate_po_count,
       r.missing::BIGINT AS missing_cost_count, r.in_transit::BIGINT AS in_transit_count,
       c.delivered::BIGINT AS delivered_count
FROM raw_counts r, clean_counts c
"""

QUALITY_LOG_SQL = """
WITH a AS (
    SELECT count(*) AS total_rows, count(DISTINCT po_id) AS unique_po_ids,
           count(*) FILTER (WHERE unit_cost_usd IS NULL) AS blank_costs,
           count(*) FILTER (WHERE lower(po_status) = 'in transit') AS in_transit,
           count(*) FILTER (WHERE incoterm IS NOT NULL AND incoterm <> upper(incoterm)) AS mismatch
    FROM purchase_orders
)
SELECT 'total_rows' AS check_name, total_rows::BIGINT AS result FROM a
UNION ALL SELECT 'unique_po_ids', unique_po_ids::BIGINT FROM a
UNION ALL SELECT 'duplicate_rows', (total_rows - unique_po_ids)::BIGINT FROM a
UNION ALL SELECT 'blank_costs', blank_costs::BIGINT FROM a
UNION ALL SELECT 'in_transit', in_transit::BIGINT FROM a
UNION ALL SELECT 'incoterm_case_mismatch', mismatch::BIGINT FROM a
"""

KEY_VIOLATIONS_SQL = """
SELECT 'suppliers' AS table_name, supplier_id AS key_value, count(*)::BIGINT AS rows
FROM suppliers GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'tariff_reference', concat_ws('|', country, hs_code), count(*)::BIGINT
FROM tariff_reference GROUP BY country, hs_code HAVING count(*) > 1
UNION ALL
SELECT 'tariff_scenarios', scenario_name, count(*)::BIGINT
FROM tariff_scenarios GROUP BY scenario_name HAVING count(*) > 1
UNION ALL
SELECT 'quality_defects', defect_id, count(*)::BIGINT
FROM quality_defects GROUP BY defect_id HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'po_supplier' AS relation, CAST(p.ingest_seq AS VARCHAR) AS child_key, p.supplier_id AS missing_value
FROM purchase_orders p
WHERE p.supplier_id IS NOT NULL AND p.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION
SELECT 'defect_supplier', d.defect_id, d.supplier_id
FROM quality_defects d
WHERE d.supplier_id IS NOT NULL AND d.supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION
SELECT 'defect_po', d.defect_id, d.po_id
FROM quality_defects d
WHERE d.po_id IS NOT NULL AND d.po_id NOT IN (SELECT po_id FROM purchase_orders WHERE po_id IS NOT NULL)
"""

RESUBMISSION_CONFLICTS_SQL = """
SELECT po_id, count(*)::BIGINT AS submissions,
       count(DISTINCT struct_pack(supplier_id, product_category, hs_code, po_date, quantity, unit_cost_usd,
             incoterm, freight_mode, promised_delivery_date, actual_delivery_date, customs_clearance_days,
             defect_flag, po_status))::BIGINT AS versions,
       min(struct_pack(s := ingest_seq, v := po_status)).v AS first_status,
       max(struct_pack(s := ingest_seq, v := po_status)).v AS last_status,
       min(struct_pack(s := ingest_seq, v := unit_cost_usd)).v AS first_cost,
       max(struct_pack(s := ingest_seq, v := unit_cost_usd)).v AS last_cost
FROM purchase_orders GROUP BY po_id
HAVING count(DISTINCT struct_pack(supplier_id, product_category, hs_code, po_date, quantity, unit_cost_usd,
             incoterm, freight_mode, promised_delivery_date, actual_delivery_date, customs_clearance_days,
             defect_flag, po_status)) > 1
"""

DEFECT_LOG_RECONCILIATION_SQL = "WITH clean AS (" + CLEAN_ORDERS_SQL + """),
logged AS (
    SELECT po_id, count(*) AS defect_rows, sum(defect_qty) AS defect_units
    FROM (SELECT DISTINCT * FROM quality_defects) GROUP BY po_id
),
tagged AS (
    SELECT c.po_id, c.supplier_id, c.defect_flag,
           coalesce(l.defect_rows, 0)::BIGINT AS defect_rows,
           coalesce(l.defect_units, 0)::BIGINT AS defect_units,
           CASE WHEN c.defect_flag = 'Y' AND l.po_id IS NULL THEN 'flag_without_log'
                WHEN l.po_id IS NOT NULL AND c.defect_flag IS DISTINCT FROM 'Y' THEN 'log_without_flag' END AS issue
    FROM clean c LEFT JOIN logged l ON l.po_id = c.po_id
)
SELECT * FROM tagged WHERE issue IS NOT NULL
"""

SUPPLIER_NAME_COLLISIONS_SQL = """
SELECT supplier_name, count(DISTINCT supplier_id)::BIGINT AS suppliers,
       list_sort(list(DISTINCT supplier_id)) AS supplier_ids
FROM suppliers GROUP BY supplier_name HAVING count(DISTINCT supplier_id) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH first_submission AS (
    SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY ingest_seq) = 1
)
SELECT po_id, supplier_id, CAST(po_date AS DATE) AS po_date, loaded_at,
       ((epoch_us(loaded_at) - epoch_us(CAST(CAST(po_date AS DATE) AS TIMESTAMP))) // 86400000000)::INTEGER AS days_late
FROM first_submission
WHERE loaded_at > CAST(CAST(po_date AS DATE) AS TIMESTAMP) + INTERVAL 14 DAY
"""

TARIFF_RATE_CONSISTENCY_SQL = """
SELECT country, hs_code, base_effective_rate,
       CAST(base_mfn_rate + section_301_rate + section_122_surcharge AS DECIMAL(7,4)) AS component_sum,
       CAST(base_effective_rate - (base_mfn_rate + section_301_rate + section_122_surcharge) AS DECIMAL(7,4)) AS difference
FROM tariff_reference
WHERE base_effective_rate IS DISTINCT FROM base_mfn_rate + section_301_rate + section_122_surcharge
"""


def _row_rules_sql() -> str:
    """Reference SQL (DuckDB) for every broken row rule, built from the rule tables above."""
    keys = {
        "suppliers": "supplier_id",
        "tariff_reference": "concat_ws('|', country, hs_code)",
        "tariff_scenarios": "scenario_name",
        "purchase_orders": "CAST(ingest_seq AS VARCHAR)",
        "quality_defects": "defect_id",
    }
    enums = {
        "suppliers": {"region": REGIONS, "usmca_qualifying": USMCA_VALUES},
        "tariff_reference": {"usmca_qualifying": USMCA_VALUES},
        "tariff_scenarios": {"adjustment_type": ADJUSTMENT_TYPES},
        "purchase_orders": {"defect_flag": DEFECT_FLAGS, "po_status": PO_STATUSES},
        "quality_defects": {"resolution": RESOLUTIONS},
    }
    ranges = {
        "tariff_reference": {c: f"{c} < 0 OR {c} > 1" for c in RATE_COLUMNS},
        "purchase_orders": {
            "quantity": "quantity <= 0",
            "unit_cost_usd": "unit_cost_usd < 0",
            "customs_clearance_days": "customs_clearance_days < 0",
        },
        "quality_defects": {"defect_qty": "defect_qty <= 0"},
    }
    types = {
        "purchase_orders": {
            "po_date": "try_strptime(po_date, '%Y-%m-%d') IS NULL",
            "promised_delivery_date": "try_strptime(promised_delivery_date, '%Y-%m-%d') IS NULL",
            "actual_delivery_date": "actual_delivery_date <> '' AND try_strptime(actual_delivery_date, '%Y-%m-%d') IS NULL",
        }
    }
    parts = []
    for table, columns in DECLARED_COLUMNS.items():
        key = keys[table]

        def select(column: str, rule: str, condition: str) -> str:
            return (
                f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, "
                f"'{rule}' AS rule FROM {table} WHERE {condition}"
            )

        parts += [select(c, "not_null", f"{c} IS NULL") for c in columns if c not in NULLABLE[table]]
        for column, allowed in enums.get(table, {}).items():
            listed = ", ".join(f"'{v}'" for v in allowed)
            parts.append(select(column, "enum", f"{column} IS NOT NULL AND {column} NOT IN ({listed})"))
        for column, broken in ranges.get(table, {}).items():
            parts.append(select(column, "range", f"{column} IS NOT NULL AND ({broken})"))
        for column, broken in types.get(table, {}).items():
            parts.append(select(column, "type", f"{column} IS NOT NULL AND {broken}"))
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


ROW_RULE_VIOLATIONS_SQL = _row_rules_sql()
