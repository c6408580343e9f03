from pyspark.sql import functions as F

from procurelens.functions.text import strip_whitespace, title_case

SAMPLES = [
    "  delivered ", "\tIN TRANSIT\t", "in-transit", "open ", "　cancelled", "OCEAN  FREIGHT",
    "o'brien x", "2nd shift", "", "a", "air", "mIxEd CaSe", "x\x1cy", "\x1f\x0bTruck\r\n", "rail--road",
]


def test_strip_and_title_match_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    got = df.select(strip_whitespace("s").alias("stripped"), title_case(strip_whitespace("s")).alias("titled")).collect()
    for text, row in zip(SAMPLES + [None], got):
        if text is None:
            assert row["stripped"] is None and row["titled"] is None
        else:
            assert row["stripped"] == text.strip()
            assert row["titled"] == text.strip().title()


def test_upper_after_strip(spark):
    df = spark.createDataFrame([(" fob\t",), ("Cif",)], "s string")
    assert [r[0] for r in df.select(F.upper(strip_whitespace("s"))).collect()] == ["FOB", "CIF"]
