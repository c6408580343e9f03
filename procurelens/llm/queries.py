"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, source_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import decontamination, language_id, main_text, mixing, pii, quality_rules, secrets, simhash, toxicity
from procurelens.llm import piece_encoding, ranked_search
from procurelens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word, and which items."""
    found = decontamination.find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return decontamination.contamination(found).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def _same(kind: str) -> Callable[[Column], Column]:
    return lambda other: F.when(other == kind, kind)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of their places, and all places with ownership verdicts."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != secrets.BARE)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _same(kind)))).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from and measures accuracy."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_on(docs.where(~held_out))
    found = language_id.identify(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training blocks of every document under temperature-weighted sources."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the ids are never learned from and measure accuracy."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on(docs.where(~held_out), read_table(spark, source_dir, "labels"))
    found = toxicity.score(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return found.select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept: hard limits first, then the rules' joint verdict."""
    found = quality_rules.quality(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("good") >= 0.5)).alias("kept"), "good",
    )


def pseudonymous_documents(spark: SparkSession, source_dir: str, key: str = "change-this-key") -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms under ``key``."""
    return pii.pseudonymise(read_table(spark, source_dir, "documents"), key).select("doc_id", "text", "n_pseudonyms")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts, comments and markup."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its tokens, of their source bytes and of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, if no other is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode(read_table(spark, source_dir, "documents"), model_file, spell=True)
    return encoded.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2("bounds", 256).alias("bounds_sha256"),
    )


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), top=50)
