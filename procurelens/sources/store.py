"""Folders of Parquet parts that count only once their commit marker exists.

A writer puts each unit of work (a batch, a snapshot, a run's outputs) into
``<root>/<table>/part_id=<id>/attempt=<uuid>/`` and afterwards writes the small
marker ``<root>/_commits/<id>-<attempt>/``.  Readers see only committed (part, attempt)
pairs, the earliest attempt where two were committed, so a stopped write or commit
leaves nothing visible and never blocks a retry, which has folders of its own.
Re-running a committed part is skipped.  Everything goes
through Spark's readers and writers, so the root may be any shared file system
the cluster uses.  Nothing is ever deleted: replacement is a newer commit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "part_id string, attempt string, committed_at string"


def _missing_path(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class PartStore:
    """Committed parts of one or more tables under a shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """One row per committed part: part_id, attempt, committed_at."""
        try:
            reader = self.spark.read.schema(_COMMIT_SCHEMA).option("mode", "FAILFAST")
            return reader.option("recursiveFileLookup", "true").json(f"{self.root}/_commits")
        except AnalysisException as error:
            if _missing_path(error):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def committed_parts(self) -> dict[str, str]:
        """part_id -> attempt of every committed part (one small row per part)."""
        marks = sorted((r["committed_at"], r["part_id"], r["attempt"]) for r in self.commits().collect())
        return {part: attempt for _, part, attempt in reversed(marks)}

    def is_committed(self, part_id: str) -> bool:
        return part_id in self.committed_parts()

    def latest_part(self) -> str | None:
        parts = self.committed_parts()
        return max(parts) if parts else None

    def part_path(self, table: str, part_id: str, attempt: str) -> str:
        return f"{self.root}/{table}/part_id={part_id}/attempt={attempt}"

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def write(
        self,
        df: DataFrame,
        table: str,
        part_id: str,
        attempt: str,
        fmt: str = "parquet",
        **options,
    ) -> str:
        """Write one table of a part; invisible to readers until ``commit``."""
        path = self.part_path(table, part_id, attempt)
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(path)
        return path

    def write_parts(self, df: DataFrame, table: str, part_id: Column, attempt: str) -> list[str]:
        """Write many parts of one table in one job, each row to its ``part_id``; returns the ids in order."""
        rows = df.withColumns({"part_id": part_id, "attempt": F.lit(attempt)})
        rows.write.mode("append").partitionBy("part_id", "attempt").parquet(f"{self.root}/{table}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{table}").where(F.col("attempt") == attempt)
        return [r["part_id"] for r in written.select("part_id").distinct().orderBy("part_id").collect()]

    def commit(self, part_id: str, attempt: str) -> None:
        """Make a part visible; the marker is written by one Spark job, all or nothing."""
        self.commit_in_order([part_id], attempt)

    def commit_in_order(self, part_ids: list[str], attempt: str) -> None:
        """Make several parts of one attempt visible together, listed in the given order."""
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        marker = self.spark.createDataFrame([(part_id, attempt, stamp) for part_id in part_ids], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{part_ids[-1]}-{attempt}")

    def read(self, table: str, part_ids: list[str] | None = None, fmt: str = "parquet", **options) -> DataFrame:
        """Rows of the committed parts of ``table`` (optionally only some parts).

        Reading named part folders directly lets Spark list only those folders.
        """
        parts = self.committed_parts()
        chosen = sorted(parts) if part_ids is None else [p for p in part_ids if p in parts]
        if not chosen:
            raise FileNotFoundError(f"no committed parts of {table} under {self.root}")
        paths = [self.part_path(table, p, parts[p]) for p in chosen]
        reader = self.spark.read.format(fmt)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load(paths)

    def read_with_part(self, table: str) -> DataFrame:
        """All committed rows of ``table`` with the ``part_id`` they belong to."""
        rows = self.read(table)
        return rows.withColumn("part_id", F.regexp_extract("_metadata.file_path", "/part_id=([^/]+)/", 1))

    def read_latest(self, table: str, fmt: str = "parquet", **options) -> DataFrame:
        latest = self.latest_part()
        if latest is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        return self.read(table, [latest], fmt, **options)


def run_id() -> str:
    """Sortable id of a run: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"

