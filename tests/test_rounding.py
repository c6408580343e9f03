import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from procurelens.functions.rounding import round_exact, round_quotient


def _values():
    rng = random.Random(7)
    values = [14.95, 29.95, 12.25, 61.25, 0.00005, 2.675, -2.5, -0.05, 0.0, 1e-9, 123456.785, 0.125, 99.95,
              0.5, -0.5, 1.5, 0.0005, 0.005, 0.05, -0.00005, 4.9999999e-5, 7.5e-05, 1e-12, 1234567.125]
    values += [rng.uniform(-200, 200) for _ in range(3000)]
    values += [round(rng.uniform(0, 100), 2) + 0.005 for _ in range(1000)]
    values += [rng.randint(0, 10**6) / 2 ** rng.randint(1, 12) for _ in range(1000)]
    values += [rng.random() * 10 ** rng.randint(-8, 6) for _ in range(2000)]
    return values


@pytest.mark.parametrize("places", [0, 1, 2, 4, 6])
def test_round_exact_matches_python_round(spark, places):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    by_name, by_expression = zip(*df.select(round_exact("x", places), round_exact(F.col("x") * 1.0, places)).collect())
    expected = [round(v, places) + 0.0 for v in values]
    for got in (by_name, by_expression):
        mismatches = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
        assert not mismatches[:5]


def test_round_exact_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_exact("x", 1)).first()[0] is None


def test_round_quotient_is_exact(spark):
    rng = random.Random(11)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 97)) for _ in range(2000)]
    rows += [(Decimal("0.05"), 2), (Decimal("0.15"), 2), (Decimal("1.25"), 1), (Decimal("-0.05"), 2)]
    df = spark.createDataFrame(rows, "n decimal(20,2), d long")
    got = [r[0] for r in df.select(round_quotient(F.col("n"), F.col("d"), 2, 2)).collect()]
    for (n, d), g in zip(rows, got):
        quotient, remainder = divmod(Fraction(n) * 100 / d, 1)
        if remainder > Fraction(1, 2) or (remainder == Fraction(1, 2) and quotient % 2 == 1):
            quotient += 1
        assert g == Decimal(int(quotient)) / 100, (n, d, g)
