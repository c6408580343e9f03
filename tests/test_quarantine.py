import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.functions.values import is_broken, read_value
from procurelens.schemas import PURCHASE_ORDERS
from procurelens.sources.ingest import typed_input
from tests.fixtures import PO_ROWS, frame


def test_plain_values_only(spark):
    cases = {
        T.IntegerType(): {"12": False, " -3 ": False, "": False, None: False, "12 pcs": True, "1,200": True, "1.0": True, "9999999999": True, "1e3": True},
        T.DecimalType(12, 2): {"1250.00": False, "7": False, ".5": False, "1,250.00": True, "1.005": True, "1e3": True, "NaN": True, "\n": False},
        T.DateType(): {"2025-02-28": False, "2025-02-30": True, "28.02.2025": True, "2025-2-8": True, "TBD": True},
    }
    for target, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_broken(F.col("t"), target), read_value(F.col("t"), target)).collect()
        assert {r[0]: r[1] for r in rows} == texts
        assert all((r[2] is not None) == bool((r[0] or "").strip()) for r in rows if not r[1])


def test_a_strict_read_never_turns_a_value_into_a_null(spark):
    rows = frame(spark, PO_ROWS, PURCHASE_ORDERS).withColumn("unit_cost_usd", F.lit("1,250.00"))
    with pytest.raises(Exception, match="purchase_orders.unit_cost_usd holds a value that is no decimal.*1,250.00"):
        typed_input(rows, "purchase_orders").collect()
