"""Reading the procurement tables from a folder of Parquet or CSV files, or from stored inputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from procurelens.schemas import INPUT_TABLES
from procurelens.sources.ingest import load_raw_inputs
from procurelens.sources.store import PartStore


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Where a procurement input isn't there, it is read from ``<name>.csv`` or from the
    latest tables that an ingest or refresh stored in ``source_dir``.
    """
    try:
        return spark.read.parquet(table_path(source_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in INPUT_TABLES:
            raise
    store = PartStore(spark, source_dir)
    if store.latest_part() is not None:
        return store.read_latest(name)
    return load_raw_inputs(spark, source_dir, "csv", [name])[name]


def read_inputs(spark: SparkSession, source_dir: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
