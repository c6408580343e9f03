"""Fixity audit of web archives: which records of two replicas differ.

Every archive file gets a hash tree.  Its leaves are ranges of record offsets,
each level above joins 16 neighbouring ranges, and one root covers the whole file.
Replicas with equal roots are equal.  For the others the audit descends: it
compares the ranges below mismatching ones only, down to single records, so a few
damaged records in petabytes cost a few short lists of hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

LEAF_BYTES = 1 << 16
_FANOUT_BITS = 4
_LEVELS = 12  # 64 KiB times 16 ** 12 covers any file


def warc_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Archive records of ``pages`` (``page_id``, ``url``, ``html``): ``page_id, archive, offset, record``.

    Each page becomes a WARC/1.1 resource record; a file holds a range of
    ``pages_per_file`` ids in their order, those without an id share one.  A null page has an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    number = F.coalesce(F.floor(F.col("page_id") / pages_per_file), F.lit(-1))
    records = pages.select(
        "page_id", F.format_string("pages-%08d.warc", number).alias("archive"), F.concat(header, payload, F.lit("\r\n\r\n")).alias("record")
    )
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))


def record_hashes(records: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``archive, offset, record_id, digest`` of ``records`` (``archive``, ``offset``, ``record``); a null record has a digest of its own."""
    digest = F.coalesce(F.sha2("record", 256), F.lit("missing"))
    return records.select("archive", "offset", F.col(id_col).alias("record_id"), digest.alias("digest"))


def _joined(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """One hash for the nodes of each range, taken in the order of their offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["offset"], p["digest"])), ",")
    return nodes.groupBy(*keys).agg(F.min("offset").alias("offset"), F.sha2(text, 256).alias("digest"))


def hash_tree(hashes: DataFrame, leaf_bytes: int = LEAF_BYTES) -> list[DataFrame]:
    """Levels of every archive's tree, leaves first: ``archive, node, offset, digest``; the last has one node for each archive."""
    leaves = hashes.withColumn("node", F.floor(F.col("offset") / leaf_bytes))
    levels = [_joined(leaves, ["archive", "node"]).checkpoint()]
    while len(levels) <= _LEVELS and levels[-1].agg(F.max("node")).first()[0]:
        above = levels[-1].withColumn("node", F.shiftright("node", _FANOUT_BITS))
        levels.append(_joined(above, ["archive", "node"]).checkpoint())
    return levels


def _differing(left: DataFrame, right: DataFrame, within: DataFrame | None) -> DataFrame:
    """Nodes, below those of ``within``, that are not the same in both replicas."""
    if within is not None:
        parents = within.select("archive", F.col("node").alias("parent"))
        below = lambda level: level.withColumn("parent", F.shiftright("node", _FANOUT_BITS)).join(parents, ["archive", "parent"], "left_semi")
        left, right = below(left), below(right)
    found = left.select("archive", "node", F.col("digest").alias("one")).join(
        right.select("archive", "node", F.col("digest").alias("two")), ["archive", "node"], "full_outer"
    )
    return found.where(~F.col("one").eqNullSafe(F.col("two"))).select("archive", "node")


def audit(original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Records that differ between two replicas, each given as ``record_hashes``.

    Returns ``archive, offset, record_id, status``: ``corrupt`` if the record at
    the offset has another digest, ``missing`` or ``extra`` if only the original or only the
    replica has a record there.  A record that was cut or grew moves the ones
    behind it, which then count as missing and extra.  Repeated rows count once;
    empty tables are replicas without archives.
    """
    checkpoint_root(original.sparkSession)
    sides = [h.dropDuplicates(["archive", "offset", "digest"]).checkpoint() for h in (original, replica)]
    trees = [hash_tree(side, leaf_bytes) for side in sides]
    height = max(map(len, trees))
    for tree in trees:  # a shorter tree's root stands for itself on the levels above
        while len(tree) < height:
            tree.append(_joined(tree[-1].withColumn("node", F.shiftright("node", _FANOUT_BITS)), ["archive", "node"]))
    found = None
    for left, right in zip(*map(reversed, trees)):
        found = _differing(left, right, found).checkpoint()
    suspects = [side.withColumn("node", F.floor(F.col("offset") / leaf_bytes)).join(found, ["archive", "node"], "left_semi") for side in sides]
    one, two = (
        s.groupBy("archive", "offset").agg(F.min("record_id").alias(f"{name}_id"), F.sort_array(F.collect_list("digest")).alias(name))
        for s, name in zip(suspects, ("one", "two"))
    )
    both = one.join(two, ["archive", "offset"], "full_outer").where(~F.col("one").eqNullSafe(F.col("two")))
    status = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "extra").otherwise("corrupt")
    return both.select("archive", "offset", F.coalesce("one_id", "two_id").alias("record_id"), status.alias("status"))
