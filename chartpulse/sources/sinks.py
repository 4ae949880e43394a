"""Writing result tables and reading them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartpulse.session import run_folder

log = logging.getLogger(__name__)


def store(df: DataFrame, name: str, fmt: str = "parquet", mode: str = "errorifexists",
          counts: dict[str, Observation] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table and return a DataFrame over the written files.

    The table goes to ``path`` or to a new folder under the session's
    checkpoint root. Reading the written files back cuts the lineage, so
    later actions neither recompute the job nor depend on lost executors.
    The row count is gathered during the write (no second pass) and logged,
    together with any ``counts`` observations from inside the plan.
    """
    spark = df.sparkSession
    target = path or f"{run_folder(spark, name)}/{name}"
    written = Observation(f"{name}_rows")
    observed = df.observe(written, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).format(fmt).save(target)
    log.info("%s: wrote %s rows to %s", name, written.get.get("rows"), target)
    for step, obs in (counts or {}).items():
        log.info("%s: %s rows after %s", name, obs.get.get("rows"), step)
    return spark.read.format(fmt).load(target)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a header CSV that round-trips quotes and line breaks (see ``sources.csv.scan_csv``).

    An existing ``path`` is left alone (the write fails) unless the caller asks for another mode.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", False)
       .csv(path))
