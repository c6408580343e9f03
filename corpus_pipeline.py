"""From raw documents to a training order, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps, with the
columns of ``documents``; the last one returns the blocks in which each document is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import decontamination, mixing, secrets, simhash, toxicity
from procurelens.session import run_folder
from procurelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train_on(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.scorer(spark, model)("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with live-looking secrets blotted out."""
    clean = secrets.redact(docs, secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training blocks that read each document."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the shared checkpoint folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
