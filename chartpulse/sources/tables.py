"""Reading the input tables by name with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS

WIDE_TABLES = {"thumbnails", "thumbnail_embeddings", "title_embeddings", "score_requests"}


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


class EmptyInputError(ValueError):
    """A job was given an empty table where it needs rows."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, table: str = "input") -> None:
    """Raise when any of ``columns`` is absent from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns and cast to the declared schema.

    Optional columns absent from the file come back as typed NULLs; columns
    not in the declared schema are dropped, so the scan reads only what the
    schema names (and Catalyst prunes further to what a job uses).
    """
    schema = INPUT_SCHEMAS[name]
    require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def spread(df: DataFrame, rows_per_task: int = 2_000) -> DataFrame:
    """Deal rows over more tasks where they come in few large pieces, such as a file that cannot be split."""
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks) if tasks > df.rdd.getNumPartitions() else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` with its declared schema.

    Tables of vectors and images are spread over tasks, as every row means much work.
    """
    table = conform(spark.read.parquet(table_path(data_dir, name)), name)
    return spread(table) if name in WIDE_TABLES else table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables read by name with their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]


def refuse_empty(df: DataFrame, what: str) -> None:
    """Raise when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
