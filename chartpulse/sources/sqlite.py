"""SQLite tables as a Spark data source, read in parallel rowid ranges.

Registered as format ``sqlite``::

    register(spark)
    df = (spark.read.format("sqlite").option("path", "/shared/chart.db")
          .option("table", "video_stats").option("columns", "video_id,current_position,updated_at")
          .option("partitions", 64).schema(schema).load())

The table's rowid range is split into ``partitions`` slices, each read by its
own task with a ``WHERE rowid BETWEEN`` query, so no task reads the whole
table. The database file must be on storage every executor can read. Text
timestamps are parsed by Spark after loading (see ``scan_sqlite``).
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class RowidRange(InputPartition):
    """One task's slice of a table: rowids from ``low`` to ``high``."""

    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low, self.high = low, high


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class SqliteReader(DataSourceReader):
    """Reads one rowid slice per partition with a read-only connection."""

    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.columns = [c.strip() for c in options.get("columns", "").split(",") if c.strip()] or \
            [f.name for f in schema.fields]
        self.parts = max(1, int(options.get("partitions", "8")))

    def partitions(self):
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if low is None:
            return [RowidRange(1, 0)]
        step = max(1, -(-(high - low + 1) // self.parts))
        return [RowidRange(a, min(high, a + step - 1)) for a in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        cols = ", ".join(_quote(c) for c in self.columns)
        sql = f"SELECT {cols} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ?"
        con = sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)
        try:
            yield from con.execute(sql, (partition.low, partition.high))
        finally:
            con.close()


class SqliteSource(DataSource):
    """``format("sqlite")``: options path, table, columns (comma-separated), partitions."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self):
        cols = [c.strip() for c in self.options.get("columns", "").split(",") if c.strip()]
        return ", ".join(f"{c} string" for c in cols)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SqliteReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the ``sqlite`` format with the session."""
    spark.dataSource.register(SqliteSource)


def scan_sqlite(spark: SparkSession, path: str, table: str, schema: T.StructType,
                partitions: int = 8) -> DataFrame:
    """Load chosen columns of a SQLite table; text times become timestamps (bad ones NULL).

    Columns are read as SQLite stores them (text, integer, real) and then cast
    to ``schema``; timestamp columns stored as text are parsed by Spark.
    """
    register(spark)
    raw_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampType, T.StringType))
                      else f.dataType) for f in schema.fields])
    raw = (spark.read.format("sqlite").schema(raw_schema).option("path", path).option("table", table)
                .option("columns", ",".join(f.name for f in schema.fields))
                .option("partitions", str(partitions)).load())
    return raw.select(*[
        (F.col(f.name).try_cast(f.dataType) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast(f.dataType))
        .alias(f.name) for f in schema.fields])
