"""CSV exchange of stage tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartpulse.sources.tables import require_columns


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             required: Sequence[str] = ()) -> DataFrame:
    """Read a header CSV written by ``sink_csv`` (or a spreadsheet export).

    Quoted fields may hold quotes and line breaks; a leading byte-order mark is
    ignored. Columns are read as text and cast to ``schema``; a time that does
    not parse becomes NULL instead of failing the job. Required columns must be
    present in the header.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("encoding", "UTF-8").csv(path))
    raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    require_columns(raw, required, path)
    cols = []
    for f in schema.fields:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
