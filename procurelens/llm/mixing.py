"""Mixing sources to target weights by temperature.

A source with token share ``p`` gets a weight in proportion to ``p ** exponent``:
1 keeps the natural mix, 0 weighs all sources alike.  The exponent is bisected to
meet a target entropy or a limit on repetition.  The weights then become a
training order of blocks, each of which holds every source in its share.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
_STEPS_PER_JOB = 5
_JOBS = 6
_BINS = 4096


def _measures(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """Entropy of the weights and the largest repetition relative to the smallest, by exponent."""
    grid = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
    power, repeats = F.pow("share", "exponent"), F.pow("share", F.col("exponent") - 1)
    rows = grid.groupBy("exponent").agg(
        F.sum(power).alias("total"), F.sum(power * F.log("share")).alias("logs"),
        (F.max(repeats) / F.min(repeats)).alias("repeats"),
    )
    entropy = F.log("total") - F.col("exponent") * F.col("logs") / F.col("total")
    return {r["exponent"]: (r["entropy"], r["repeats"]) for r in rows.select("exponent", entropy.alias("entropy"), "repeats").collect()}


def temperature_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> float:
    """The exponent from 0 to 1 that meets the target; ``shares`` has one positive ``share`` per source.

    With ``target_entropy`` (nats) it is the largest exponent whose weights reach
    that entropy, 0 if none does.  Otherwise it is the smallest one that repeats
    no source more than ``max_repeats`` times as often as the least repeated one.
    Each Spark job evaluates the inner points of five bisection steps at once.
    """
    low, high = 0.0, 1.0
    for _ in range(_JOBS):
        parts = 2**_STEPS_PER_JOB
        points = [low + (high - low) * i / parts for i in range(parts + 1)]
        found = _measures(shares, points)
        if not found:
            return 1.0
        if target_entropy is not None:
            met = [p for p in points if found[p][0] >= target_entropy]
            low = max(met, default=0.0)
            high = min((p for p in points if p > low), default=low)
        else:
            high = min((p for p in points if found[p][1] <= max_repeats), default=1.0)
            low = max((p for p in points if p < high), default=high)
        if low == high:
            break
    return low if target_entropy is not None else high


def _unit(*parts: Column) -> Column:
    """A number from 0 to 1, 1 excluded, drawn by hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    budget_tokens: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Where each document is read in training: one row per row of ``docs``.

    Returns ``doc_id, source, tokens, weight, repeats, blocks``: the source's
    weight and how often the source is read on average, and the numbers of the
    blocks that read the document, one for each time.  Within a block, documents are
    read in the order of a hash.

    Without ``budget_tokens`` the budget is the smallest one that reads every
    document at least once, so nothing is left out.  A source is read in whole
    epochs, each in a new order; the last, partial epoch is a prefix of its order,
    cut at one of 4,096 hash bins, so budgets are met to within a bin (about
    1/4,096 of the source).  Tokens are white-space separated words.  Rows without
    a source form a source of their own, a source without any word is read once,
    rows with equal id and text share their blocks.
    """
    checkpoint_root(docs.sparkSession)
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != ""))
    slim = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.cast("long").alias("tokens"),
        F.xxhash64(F.col(id_col), F.col("text")).alias("key"),
    ).checkpoint()
    sizes = slim.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = sizes.agg(F.sum("source_tokens")).first()[0] or 0
    sizes = sizes.withColumn("share", F.col("source_tokens") / F.lit(float(max(total, 1))))
    worded = sizes.where("share > 0")
    exponent = temperature_exponent(worded, target_entropy, max_repeats)
    scale, least = worded.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    scale, least = scale or 1.0, least or 1.0
    budget = budget_tokens if budget_tokens is not None else total * scale / least
    weights = sizes.select(
        F.col("source").alias("_source"), "source_tokens",
        F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / scale).otherwise(0.0).alias("weight"),
    )
    # Rounding guards whole numbers of epochs against the last bits of a power.
    repeats = F.round(F.col("weight") * budget / F.col("source_tokens"), 9)
    weights = weights.withColumn("repeats", F.when(F.col("source_tokens") > 0, repeats).otherwise(1.0))
    # Small tables of their own, so that Spark may broadcast them or split a dominant source's side of the join.
    weights = weights.withColumn("epochs", F.floor("repeats").cast("int")).checkpoint()

    drawn = slim.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
    last = F.floor(_unit(F.col("key"), F.lit(seed), F.col("epochs")) * _BINS).cast("int")
    bins = drawn.groupBy("_source", last.alias("bin"), "source_tokens", "repeats", "epochs").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("_source").orderBy("bin"))
    wanted = (F.col("repeats") - F.col("epochs")) * F.col("source_tokens")
    cuts = bins.withColumn("in", upto - F.col("tokens") / 2 <= wanted).where((F.col("in")) & (wanted > 0))
    cuts = cuts.groupBy(F.col("_source").alias("_cut_source")).agg(F.max("bin").alias("cut"))
    plan = weights.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").checkpoint()

    blocks = max(1, round(budget / block_tokens))
    placed = slim.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
    reads = F.col("epochs") + F.when(last <= F.coalesce("cut", F.lit(-1)), 1).otherwise(0)
    epochs = F.when(reads > 0, F.sequence(F.lit(0), reads - 1)).otherwise(F.array().cast("array<int>"))

    def block(epoch: Column) -> Column:
        progress = (epoch + _unit(F.col("key"), F.lit(seed), epoch)) / F.col("repeats")
        return F.least(F.floor(progress * blocks).cast("int"), F.lit(blocks - 1))

    return placed.select("doc_id", "source", "tokens", "weight", "repeats", F.transform(epochs, block).alias("blocks"))
