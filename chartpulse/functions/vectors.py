"""Vector columns: one array column inside the library, ``<name>_<i>`` columns for export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def widen_embedding(df: DataFrame, col: str, dim: int, prefix: str | None = None) -> DataFrame:
    """Replace array column ``col`` by ``<prefix>_0 .. <prefix>_<dim-1>`` scalar columns (one select)."""
    name = prefix or col
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(col)[i].alias(f"{name}_{i}") for i in range(dim)])


def narrow_embedding(df: DataFrame, prefix: str, out: str | None = None) -> DataFrame:
    """Collect ``<prefix>_<i>`` columns (in index order) back into one float array column."""
    pattern = f"{prefix}_"
    idx = sorted((int(c[len(pattern):]), c) for c in df.columns
                 if c.startswith(pattern) and c[len(pattern):].isdigit())
    keep = [c for c in df.columns if c not in {name for _, name in idx}]
    return df.select(*keep, F.array(*[F.col(c).cast("float") for _, c in idx]).alias(out or prefix))


def select_features(df: DataFrame, base: Sequence[str], prefixes: Sequence[str] = (),
                    categorical: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Listed and prefixed columns that exist, split into numeric and categorical.

    Numeric means a numeric type; columns named in ``categorical`` count as
    categorical whatever their type (a cluster id is a category, not a number).
    """
    present = [c for c in base if c in df.columns]
    present += [c for c in df.columns if any(c.startswith(p) for p in prefixes) and c not in present]
    types = dict(df.dtypes)
    forced = set(categorical)
    numeric = [c for c in present if c not in forced and isinstance(df.schema[c].dataType, T.NumericType)]
    cats = [c for c in present if c in forced or (c not in numeric and types[c] == "string")]
    return numeric, cats


def align_features(df: DataFrame, names: Sequence[str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Columns ``names`` in that order; absent ones filled with their default (else 0)."""
    defaults = defaults or {}
    cols = []
    for n in names:
        if n in df.columns:
            cols.append(F.col(n))
        else:
            cols.append(F.lit(defaults.get(n, 0)).alias(n))
    return df.select(*cols)
