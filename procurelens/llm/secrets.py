"""Secrets in documents, weighed by who else publishes them.

Patterns find candidates in every text.  A candidate that many owners publish is
a copied example (a key from a tutorial, a checksum of a common file); one that
a few owners hold looks live.  Live values are also marked where they appear
without their context: a second pass looks up every token of six or more
characters among the values of the first.  Everything is a DataFrame expression, and
only hashes leave the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

# Kind, pattern and the group that holds the value, in the order in which equal starts are listed.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
MIN_ASSIGNED_CHARS = 6
BARE = "bare"
# Tokens from their first to their last letter or digit, with padding behind them; then their parts between slashes and full stops.
_WHOLE, _PART = (
    rf"([A-Za-z0-9][{inner}]{{{MIN_ASSIGNED_CHARS - 2},}}[A-Za-z0-9])=*" for inner in ("A-Za-z0-9+/_.-", "A-Za-z0-9+_-")
)
_HAS_PARTS = "[A-Za-z0-9+/_.-][/.][A-Za-z0-9+/_.-]"
BROADCAST_ROWS = 500_000  # 8-byte hashes of values, with the text that holds them, sent to every executor; more are joined by a shuffle
_RANKS = {kind: rank for rank, kind in enumerate([*PATTERNS, BARE])}
_BLOCK = 1000
_DOC = ("doc_id", "text_key", "owner", "repository")
_SPAN = "struct<start:int,rank:int,end:int,kind:string,digest:string,key:bigint>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Text lengths before and in each match, and its value: the pieces between matches give the positions."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(gaps, F.arrays_zip(found.alias("found"), values.alias("value")), lambda gap, match: F.struct(
        gap.alias("gap"), F.length(match["found"]).alias("size"), match["value"].alias("value")))
    return F.when(text.rlike(pattern), F.filter(steps, lambda step: step["size"].isNotNull()))


def _trimmed(value: Column) -> Column:
    """An assigned value as it is compared with bare tokens: without a "name=" before it and punctuation around it."""
    last = F.substring_index(F.rtrim(value, F.lit("+/_.=-")), "=", -1)
    return F.when(value.rlike("[A-Za-z0-9]"), F.ltrim(last, F.lit("+/_.-"))).otherwise(value)


def _spans(steps: Column, kind: str, keys: Column | None = None) -> Column:
    """Matches, or those whose value is in ``keys``, with their start and end: running sums within blocks, then over the blocks."""

    def walk(block: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

        def add(done: Column, step: Column) -> Column:
            start = done["at"] + step["gap"]
            end = start + step["size"]
            value = _trimmed(step["value"]) if kind == "assign" else step["value"]
            span = F.struct(
                start.alias("start"), F.lit(_RANKS[kind]).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                (F.lit(None).cast("string") if kind == BARE else F.sha2(value, 256)).alias("digest"),
                F.when(F.length(step["value"]) >= (MIN_ASSIGNED_CHARS if kind == "assign" else 0), F.xxhash64(value)).alias("key"),
            )
            spans = F.concat(done["spans"], F.array(span))
            if keys is not None:
                spans = F.when(F.array_contains(keys, F.xxhash64(value)), spans).otherwise(done["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        return F.aggregate(block, nothing, add)

    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda i: walk(F.slice(steps, i * _BLOCK + 1, _BLOCK)))
    placed = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("spans")),
        lambda done, block: F.struct(
            (done["at"] + block["at"]).alias("at"),
            F.concat(done["spans"], F.array(F.transform(block["spans"], lambda s: F.struct(
                (s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end"),
                s["kind"].alias("kind"), s["digest"].alias("digest"), s["key"].alias("key"))))).alias("spans"),
        ),
        lambda done: F.flatten(done["spans"]),
    )
    found = F.when(F.size(steps) > 0, F.filter(placed, lambda span: span["key"].isNotNull()))
    return F.coalesce(found, F.array().cast(f"array<{_SPAN}>"))


def _small(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``rows``, broadcast if they, or the rows that they were grouped from, are few enough."""
    return F.broadcast(rows) if (source or rows).count() <= BROADCAST_ROWS else rows


def _holders(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Which of ``values`` (``key``, ``digest``) are tokens of which text, without their places."""
    text = F.col("text")
    parts = F.when(text.rlike(_HAS_PARTS), F.regexp_extract_all(text, F.lit(_PART), F.lit(1)))
    tokens = F.concat(F.regexp_extract_all(text, F.lit(_WHOLE), F.lit(1)), F.coalesce(parts, F.array().cast("array<string>")))
    keys = rows.select(*_DOC, F.explode(F.transform(tokens, lambda token: F.xxhash64(token))).alias("key"))
    return keys.join(_small(values), "key").distinct()


def _copies(rows: DataFrame, held: DataFrame) -> DataFrame:
    """A ``bare`` span for every token of ``rows`` that ``held`` (``doc_id, text_key, key, digest``) lists for its text."""
    wanted = held.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("key").alias("keys"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    text = F.col("text")
    matched = rows.join(_small(wanted, held), same).select(
        "doc_id", "text_key", "keys", _matches(text, _WHOLE, 1).alias("whole"),
        F.when(text.rlike(_HAS_PARTS), _matches(text, _PART, 1)).alias("parts"),
    )
    found = F.concat(*(_spans(F.col(part), BARE, F.col("keys")) for part in ("whole", "parts")))
    spans = matched.select("doc_id", "text_key", F.explode(found).alias("span")).withColumn("key", F.col("span.key"))
    digests = _small(held.select("key", "digest").distinct())
    return spans.join(digests, "key").select("doc_id", "text_key", F.col("span").withField("digest", F.col("digest")).alias("span"))


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` without the bare ones that overlap a pattern's span in their text."""
    at, pattern = F.col("span"), F.col("span.kind") != BARE
    one_text = Window.partitionBy("doc_id", "text_key")
    ended = F.max(F.when(pattern, at["end"])).over(one_text.orderBy(at["start"]))
    begins = F.min(F.when(pattern, at["start"])).over(one_text.orderBy(at["start"].desc()))
    marked = spans.withColumns({"_ended": ended, "_begins": begins})
    overlaps = F.coalesce(F.col("_ended") > at["start"], F.lit(False)) | F.coalesce(F.col("_begins") < at["end"], F.lit(False))
    return marked.where(pattern | ~overlaps).drop("_ended", "_begins")


def find_secrets(
    docs: DataFrame, min_owners: int = 3, id_col: str = "doc_id", owner_col: str = "source", repository_col: str = "doc_id"
) -> DataFrame:
    """``(doc_id, text_key, spans)`` for every row of ``docs``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, the
    value's ``digest`` (without punctuation around the value), ``owners`` and ``repositories`` (how many publish the value) and
    ``live`` (fewer than ``min_owners`` owners).  Spans of the patterns are always
    listed; a bare token is listed if the patterns found its value elsewhere and
    it is live.  ``text_key`` is the XXH64 of the text and tells rows with the
    same id apart.  A null text has no spans, rows without an owner count as one
    owner, repeated rows get the same spans.  An empty table gives no rows, and other columns of ``docs`` play no part.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), text.alias("text"),
    )
    matched = rows.select(*_DOC, *(_matches(F.col("text"), *pattern).alias(kind) for kind, pattern in PATTERNS.items()))
    spans = F.array_sort(F.concat(*(_spans(F.col(kind), kind) for kind in PATTERNS)))
    scanned = matched.select(*_DOC, spans.alias("base")).checkpoint()
    based = scanned.select(*_DOC, F.explode("base").alias("span"))
    values = based.select("span.key", "span.digest").distinct().checkpoint()
    holders = _holders(rows, values).checkpoint()
    listed = based.select(*_DOC, "span.digest").unionByName(holders.select(*_DOC, "digest"))
    held = listed.select("digest", "owner", "repository").distinct()
    held = held.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    known = held.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    known = known.withColumn("live", F.col("owners") < min_owners).checkpoint()
    live = holders.join(known.where("live"), "digest").select("doc_id", "text_key", "key", "digest").checkpoint()
    listed = based.select("doc_id", "text_key", "span").unionByName(_copies(rows, live)).distinct()
    judged = listed.withColumn("digest", F.col("span.digest")).join(known, "digest")
    spans = _apart(judged).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(
            *(f"span.{name}" for name in ("start", "rank", "end", "kind", "digest")), "owners", "repositories", "live"))).alias("spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    found = scanned.select("doc_id", "text_key").join(spans, same, "left").select("doc_id", "text_key", "spans")
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, mark: str = "[SECRET]", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every live span of ``find_secrets(docs)`` replaced by ``mark``; other texts stay as they are."""
    live = found.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.filter("spans", lambda s: s["live"]).alias("_live")
    ).where(F.size("_live") > 0).dropDuplicates(["_id", "_key"])
    joined = docs.join(live, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")

    def hide(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    hidden = F.aggregate("_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide, rest)
    return joined.withColumn("text", F.when(F.col("_live").isNotNull(), hidden).otherwise(F.col("text"))).select(*docs.columns)
