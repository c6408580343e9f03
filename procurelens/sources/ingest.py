"""Reading raw procurement inputs by column name, with the required-column check.

Columns bind by name, so extra columns pass and column order does not matter.
Every input is checked before any job reads rows or anything is written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.functions.values import is_broken, read_value
from procurelens.schemas import INPUT_TABLES, REQUIRED_COLUMNS, SCHEMAS

FORMATS = ("parquet", "csv")
_ROWS_PER_FILE = 1 << 33  # a row's number in its file stays below this


def input_path(source_dir: str, name: str, fmt: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def numbered_by_file(df: DataFrame, position: Column, column: str) -> DataFrame:
    """Number rows by file name, then by ``position`` in the file; numbers rise but leave gaps."""
    # A local file is file:///a in one place and file:/a in the other.
    files = [(path.replace("file:///", "file:/"), n) for n, path in enumerate(sorted(set(df.inputFiles())))]
    order = df.sparkSession.createDataFrame(files, "_file string, _file_number long")
    placed = df.select("*", F.replace("_metadata.file_path", F.lit("file:///"), F.lit("file:/")).alias("_file"), position.alias("_position"))
    file_number = F.coalesce("_file_number", F.raise_error(F.concat(F.lit("input file without a number: "), "_file")).cast("long"))
    number = file_number * _ROWS_PER_FILE + F.col("_position") + 1
    return placed.join(F.broadcast(order), "_file", "left").withColumn(column, number).drop("_file", "_file_number", "_position")


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One raw input in the given format, or else Parquet if there is any and CSV if not.

    Purchase orders without an ``ingest_seq`` are numbered in feed order.  A CSV file is
    read by one task, because quoted fields may hold line breaks: land large
    feeds as several files.  A missing input raises FileNotFoundError.
    """
    for each in (fmt,) if fmt else FORMATS:
        reader = spark.read.format(each)
        position = F.col("_metadata.row_index")
        if each == "csv":
            reader = reader.options(header="true", escape='"', multiLine="true")
            position = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROWS_PER_FILE - 1))
        try:
            df = reader.load(input_path(source_dir, name, each))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        if name == "purchase_orders" and "ingest_seq" not in map(str.lower, df.columns):
            df = numbered_by_file(df, position, "ingest_seq")
        return df
    raise FileNotFoundError(f"input {name} not found in {source_dir}")


def missing_required_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, column) for every required column absent from its input."""
    missing = []
    for name, required in REQUIRED_COLUMNS.items():
        if name in tables:
            present = {c.lower() for c in tables[name].columns}
            missing += [(name, c) for c in required if c not in present]
    return missing


def check_required_columns(tables: dict[str, DataFrame]) -> None:
    missing = missing_required_columns(tables)
    if missing:
        listed = ", ".join(f"{t}.{c}" for t, c in missing)
        raise ValueError(f"inputs are missing required columns: {listed}")


def _typed(column: Column, target: T.DataType, source: T.DataType, name: str) -> Column:
    if source == target:
        return column
    if not isinstance(source, T.StringType):
        return column.try_cast(target)
    message = F.concat(F.lit(f"{name} holds a value that is no {target.simpleString()}: "), column)
    return F.when(is_broken(column, target), F.raise_error(message).cast(target)).otherwise(read_value(column, target))


def typed_input(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and read their values; absent optional columns are null.

    A text that doesn't fit its column's type, such as a cost of 1,250.00, fails the job that reads it: it
    never turns into a null.  ``procurelens.plans.quarantine`` loads order feeds that hold such values.

    Raw purchase orders keep their dates as text.
    """
    schema = SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    source_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        actual = by_lower.get(field.name)
        if actual is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            typed = _typed(F.col(f"`{actual}`"), field.dataType, source_types[field.name], f"{name}.{field.name}")
            columns.append(typed.alias(field.name))
    return df.select(*columns)


def load_raw_inputs(
    spark: SparkSession, source_dir: str, fmt: str | None = None, names=INPUT_TABLES
) -> dict[str, DataFrame]:
    """The five raw inputs, checked for required columns, typed by name."""
    raw = {name: read_raw(spark, source_dir, name, fmt) for name in names}
    check_required_columns(raw)
    return {name: typed_input(df, name) for name, df in raw.items()}
