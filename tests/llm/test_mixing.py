import math

import pytest
from pyspark.sql import functions as F

from procurelens.llm import mixing


def entropy(weights):
    return -sum(w * math.log(w) for w in weights if w)


@pytest.fixture(scope="module")
def docs(spark):
    """Three sources with 6000, 1500 and 500 documents of two words."""
    rows = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") < 6000, "web").when(F.col("id") < 7500, "news").otherwise("books").alias("source"),
        F.lit(1).alias("weight"),
    )
    return rows.cache()


def summed(mixed):
    rows = mixed.groupBy("source").agg(
        F.sum(F.col("tokens") * F.size("blocks")).alias("read"), F.min(F.size("blocks")).alias("least"),
        F.max(F.size("blocks")).alias("most"), F.first("weight").alias("weight"),
    ).collect()
    return {r["source"]: r for r in rows}


def test_exponent_meets_the_target_entropy(spark):
    shares = [0.75, 0.1875, 0.0625]
    table = spark.createDataFrame([(s,) for s in shares], "share double")
    exponent = mixing.temperature_exponent(table, target_entropy=1.0)
    powers = [s**exponent for s in shares]
    assert entropy([p / sum(powers) for p in powers]) == pytest.approx(1.0, abs=1e-6)
    assert mixing.temperature_exponent(table, target_entropy=9.0) == 0.0
    assert mixing.temperature_exponent(table, target_entropy=0.1) == 1.0
    assert mixing.temperature_exponent(table, max_repeats=1000.0) == 0.0


def test_repetition_limit_and_budgets(docs):
    mixed = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=4000)
    found = summed(mixed)
    assert found["web"]["least"] == found["web"]["most"] == 1
    assert found["books"]["least"] == found["books"]["most"] == 3
    read = sum(r["read"] for r in found.values())
    for row in found.values():
        assert row["read"] / read == pytest.approx(row["weight"], rel=0.01)
    blocks = mixed.select("source", "tokens", F.explode("blocks").alias("block")).groupBy("block").pivot("source").sum("tokens").collect()
    assert len(blocks) == round(read / 4000)
    for row in blocks:  # every block holds every source in about its share
        assert row["web"] / (row["web"] + row["news"] + row["books"]) == pytest.approx(found["web"]["weight"], abs=0.08)


def test_small_budget_reads_part_of_each_source(docs):
    found = summed(mixing.mix_sources(docs, max_repeats=1.0, budget_tokens=4000))
    assert sum(r["read"] for r in found.values()) == pytest.approx(4000, rel=0.02)
    assert found["web"]["read"] == pytest.approx(3000, rel=0.02)


def test_odd_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, None, "x"), (3, " \n", "x"), (4, "some words here", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(table).collect()
    assert len(found) == 5 and all(len(r["blocks"]) >= 1 for r in found)
    assert mixing.mix_sources(table.limit(0)).count() == 0
