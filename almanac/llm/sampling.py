"""Deterministic row splits and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """crc32 of the key as text, modulo `folds`: a fixed split of the rows."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def at_most(df: DataFrame, key: str, rows: int) -> DataFrame:
    """A hash-selected sample of about `rows` rows, or all rows when there are
    fewer. The choice depends on the key alone, so reruns agree."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * rows / total))
