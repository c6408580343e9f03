"""Cleaning raw PO submissions into one priced row per purchase order.

The chain: keep the first submission of each ``po_id`` (smallest ``ingest_seq``,
even if a later copy is more complete), strip and re-case text, parse dates,
derive lead time and the on-time flag, look up the supplier's origin and the
duty rate for (origin, HS code), and price the order.  Nothing is rounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.functions.text import strip_whitespace, title_case

DATE_FORMAT = "yyyy-MM-dd"

CLEAN_COLUMNS = [
    "po_id",
    "supplier_id",
    "product_category",
    "hs_code",
    "po_date",
    "quantity",
    "unit_cost_usd",
    "incoterm",
    "freight_mode",
    "promised_delivery_date",
    "actual_delivery_date",
    "customs_clearance_days",
    "defect_flag",
    "po_status",
    "ingest_seq",
    "lead_time_days",
    "on_time_flag",
    "country",
    "region",
    "base_effective_rate",
    "base_spend_usd",
    "landed_cost_per_unit",
    "landed_spend_usd",
    "tariff_dollars",
]

_STRIPPED = ("incoterm", "freight_mode", "product_category", "po_status", "defect_flag")
_UPPER = ("incoterm", "defect_flag")
_TITLE = ("freight_mode", "po_status")


def first_submission_flag(raw: DataFrame) -> DataFrame:
    """Mark the first submission of each po_id in feed order; keep every row."""
    first = F.min("ingest_seq").over(Window.partitionBy("po_id"))
    return raw.withColumn("is_first_occurrence", F.col("ingest_seq") == first)


def first_submissions(raw: DataFrame) -> DataFrame:
    """Keep only the submission with the smallest ingest_seq of each po_id.

    ``ingest_seq`` identifies a submission, so comparing each row with the
    smallest value of its po_id needs one shuffle on po_id and a sort on po_id
    only.  (``row_number() == 1`` would add a map-side sort of every row, and
    ``dropDuplicates`` would keep an arbitrary copy.)
    """
    first = F.min("ingest_seq").over(Window.partitionBy("po_id"))
    return raw.withColumn("_first_seq", first).where(F.col("ingest_seq") == F.col("_first_seq")).drop("_first_seq")


def require_unique_keys(*tables: tuple[str, DataFrame, list[str]]) -> None:
    """One small job that raises ``ValueError`` if a key value occurs on several rows of a (name, table, keys).

    The check stands apart from the joins: a window in front of a join would keep Spark
    from splitting the rows of a dominant key.
    """
    repeated = [
        df.groupBy(*keys).count().where("count > 1").select(F.concat(F.lit(f"{name} repeats key ({', '.join(keys)}) = "), F.concat_ws("|", *keys)).alias("found"))
        for name, df, keys in tables
    ]
    found = reduce(DataFrame.union, repeated).agg(F.min("found")).first()[0]
    if found:
        raise ValueError(found)


def normalize_text(po: DataFrame) -> DataFrame:
    """Strip incoterm, freight mode, category, status and flag; re-case four of them."""
    present = set(po.columns)
    updates: dict[str, Column] = {}
    for name in _STRIPPED:
        if name in present:
            updates[name] = strip_whitespace(name)
    for name in _UPPER:
        if name in updates:
            updates[name] = F.upper(updates[name])
    for name in _TITLE:
        if name in updates:
            updates[name] = title_case(updates[name])
    return po.withColumns(updates)


def _as_date(df: DataFrame, name: str, strict: bool) -> Column:
    if isinstance(df.schema[name].dataType, T.DateType):
        return F.col(name)
    if strict:
        return F.to_date(F.col(name), DATE_FORMAT)
    return F.try_to_date(F.col(name), DATE_FORMAT)


def parse_dates(po: DataFrame) -> DataFrame:
    """Order and promised dates must parse; a bad or empty actual date becomes null."""
    return po.withColumns(
        {
            "po_date": _as_date(po, "po_date", strict=True),
            "promised_delivery_date": _as_date(po, "promised_delivery_date", strict=True),
            "actual_delivery_date": _as_date(po, "actual_delivery_date", strict=False),
        }
    )


def delivery_timing(po: DataFrame) -> DataFrame:
    """Lead time in days (0 without an actual date) and the on-time flag of deliveries."""
    actual = F.col("actual_delivery_date")
    return po.withColumns(
        {
            "lead_time_days": F.coalesce(F.datediff(actual, F.col("po_date")), F.lit(0)),
            "on_time_flag": F.when(
                F.col("po_status") == "Delivered",
                F.when(actual <= F.col("promised_delivery_date"), 1).otherwise(0),
            ).cast("int"),
        }
    )


def attach_supplier(po: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the supplier's name, country and region; unknown suppliers get nulls.

    ``supplier_known`` records whether the supplier exists, for reports that
    keep only known suppliers.
    """
    dims = suppliers.select(
        "supplier_id", "supplier_name", "country", "region", F.lit(True).alias("supplier_known")
    )
    return po.join(dims, "supplier_id", "left").withColumn(
        "supplier_known", F.coalesce(F.col("supplier_known"), F.lit(False))
    )


def attach_tariff(po: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the duty rate of (country, hs_code); without a schedule row the rate is 0.

    The schedule is a small fixed table; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    rates = tariffs.select(
        "country", "hs_code", "base_effective_rate", F.lit(True).alias("tariff_matched")
    )
    return po.join(rates, ["country", "hs_code"], "left").withColumns(
        {
            "base_effective_rate": F.coalesce(F.col("base_effective_rate"), F.lit(0)).cast(
                "decimal(5,4)"
            ),
            "tariff_matched": F.coalesce(F.col("tariff_matched"), F.lit(False)),
        }
    )


def price_orders(po: DataFrame) -> DataFrame:
    """Base, landed unit, landed and tariff amounts as exact decimals; null cost gives nulls."""
    cost = F.col("unit_cost_usd")
    quantity = F.col("quantity")
    landed_unit = cost * (F.lit(1) + F.col("base_effective_rate"))
    return (
        po.withColumns(
            {
                "base_spend_usd": (cost * quantity).cast("decimal(38,2)"),
                "landed_cost_per_unit": landed_unit.cast("decimal(38,6)"),
                "landed_spend_usd": (landed_unit * quantity).cast("decimal(38,6)"),
            }
        ).withColumn(
            "tariff_dollars",
            (F.col("landed_spend_usd") - F.col("base_spend_usd")).cast("decimal(38,6)"),
        )
    )


def prepare_submissions(raw: DataFrame) -> DataFrame:
    """Text, date and timing steps that need only the submission row itself."""
    return delivery_timing(parse_dates(normalize_text(raw)))


def enrich_orders(po: DataFrame, suppliers: DataFrame, tariffs: DataFrame, check_keys: bool = True) -> DataFrame:
    """Supplier lookup, duty lookup and pricing of first submissions already prepared."""
    if check_keys:
        require_unique_keys(("suppliers", suppliers, ["supplier_id"]), ("tariff_reference", tariffs, ["country", "hs_code"]))
    return price_orders(attach_tariff(attach_supplier(po, suppliers), tariffs))


def clean_order_rows(
    raw: DataFrame,
    suppliers: DataFrame,
    tariffs: DataFrame,
    check_keys: bool = True,
) -> DataFrame:
    """Clean POs plus supplier_name, supplier_known and tariff_matched for reports.

    Deduplication comes first: a status filter must never be pushed below it,
    as that would change which submission survives.
    """
    return enrich_orders(prepare_submissions(first_submissions(raw)), suppliers, tariffs, check_keys)


def clean_orders(
    raw: DataFrame,
    suppliers: DataFrame,
    tariffs: DataFrame,
    check_keys: bool = True,
) -> DataFrame:
    """One clean, priced row per po_id from raw submissions (the 24 clean columns)."""
    return clean_order_rows(raw, suppliers, tariffs, check_keys).select(*CLEAN_COLUMNS)


def delivered_orders(clean: DataFrame, priced_only: bool = False) -> DataFrame:
    """Clean POs with status Delivered, optionally only those with a unit cost."""
    rows = clean.where(F.col("po_status") == "Delivered")
    if priced_only:
        rows = rows.where(F.col("unit_cost_usd").isNotNull())
    return rows


# Reference SQL (DuckDB) for the clean PO table over views named like the inputs.
# Title case splits on spaces only, which covers the status and freight texts.
CLEAN_ORDERS_SQL = r"""
WITH first_submission AS (
    SELECT * FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY ingest_seq) = 1
),
normalized AS (
    SELECT
        po_id, supplier_id,
        regexp_replace(product_category, '^\s+|\s+$', '', 'g') AS product_category,
        hs_code,
        CAST(po_date AS DATE) AS po_date,
        quantity, unit_cost_usd,
        upper(regexp_replace(incoterm, '^\s+|\s+$', '', 'g')) AS incoterm,
        array_to_string(list_transform(
            string_split(lower(regexp_replace(freight_mode, '^\s+|\s+$', '', 'g')), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS freight_mode,
        CAST(promised_delivery_date AS DATE) AS promised_delivery_date,
        CAST(try_strptime(actual_delivery_date, '%Y-%m-%d') AS DATE) AS actual_delivery_date,
        customs_clearance_days,
        upper(regexp_replace(defect_flag, '^\s+|\s+$', '', 'g')) AS defect_flag,
        array_to_string(list_transform(
            string_split(lower(regexp_replace(po_status, '^\s+|\s+$', '', 'g')), ' '),
            lambda w: upper(w[1]) || w[2:]), ' ') AS po_status,
        ingest_seq
    FROM first_submission
)
SELECT
    n.po_id, n.supplier_id, n.product_category, n.hs_code, n.po_date, n.quantity,
    n.unit_cost_usd, n.incoterm, n.freight_mode, n.promised_delivery_date,
    n.actual_delivery_date, n.customs_clearance_days, n.defect_flag, n.po_status, n.ingest_seq,
    CAST(coalesce(date_diff('day', n.po_date, n.actual_delivery_date), 0) AS INTEGER) AS lead_time_days,
    CAST(CASE WHEN n.po_status = 'Delivered'
         THEN CASE WHEN n.actual_delivery_date <= n.promised_delivery_date THEN 1 ELSE 0 END
         END AS INTEGER) AS on_time_flag,
    s.country, s.region,
    CAST(coalesce(t.base_effective_rate, 0) AS DECIMAL(5,4)) AS base_effective_rate,
    CAST(n.unit_cost_usd * n.quantity AS DECIMAL(38,2)) AS base_spend_usd,
    CAST(n.unit_cost_usd * (1 + coalesce(t.base_effective_rate, 0)) AS DECIMAL(38,6)) AS landed_cost_per_unit,
    CAST(n.unit_cost_usd * (1 + coalesce(t.base_effective_rate, 0)) * n.quantity AS DECIMAL(38,6)) AS landed_spend_usd,
    CAST(n.unit_cost_usd * (1 + coalesce(t.base_effective_rate, 0)) * n.quantity
         - n.unit_cost_usd * n.quantity AS DECIMAL(38,6)) AS tariff_dollars
FROM normalized n
LEFT JOIN suppliers s ON s.supplier_id = n.supplier_id
LEFT JOIN tariff_reference t ON t.country = s.country AND t.hs_code = n.hs_code
"""
