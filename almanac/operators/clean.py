"""Cleaning operators for panels: non-finite values, empty rows, one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.parse import finite_or_null
from almanac.schemas import REPORT_MEASURES


def null_non_finite(df: DataFrame, columns: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Replace NaN, +infinity and -infinity with null in `columns`; keep all rows."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns})


def drop_empty_rows(df: DataFrame, columns: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Drop rows whose `columns` are all null or NaN; an infinity counts as present."""
    present = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in columns]
    keep = present[0]
    for p in present[1:]:
        keep = keep | p
    return df.where(keep)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per `keys`, the row with the greatest `order` tuple.

    Written as a `max_by` aggregate rather than a ranking window: the hash
    aggregate combines map-side, so a hot key (the all-areas aggregate repeated
    in every file) is reduced to one row per map task before the shuffle and
    never lands whole in one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per `keys`, the row with the smallest `order` tuple."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def merge_bulk_panel(panel_rows: DataFrame) -> DataFrame:
    """One row per (entity_code, year): the newest file wins (greatest loaded_at,
    then source_file). Values are kept as stored."""
    return latest_per_key(panel_rows, ["entity_code", "year"], ["loaded_at", "source_file"])


def clean_panel(panel_rows: DataFrame) -> DataFrame:
    """Bulk panel rows to a clean panel: non-finite measures null, newest file
    per (entity_code, year), rows with all measures null dropped."""
    merged = merge_bulk_panel(null_non_finite(panel_rows))
    return drop_empty_rows(merged).select(
        "entity_code", "entity_name", "year", *REPORT_MEASURES)
