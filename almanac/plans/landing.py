"""Batch landing: raw responses and files to stored tables, with everything that
can't be used set aside and the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.plans.store import KeyedStore
from almanac.schemas import PANEL_ROWS
from almanac.sources import fx
from almanac.sources import pages as P
from almanac.tables import materialize


def land_observations(pages: DataFrame, path: str) -> None:
    """Writes two tables under `path`, replacing earlier ones: `observations`, the
    typed records of the kept pages of every fetch, and `quarantine`, every
    unusable response (null position) and every record of a good page that gives
    no observation. Bodies are parsed once for both."""
    rows = materialize(P.landed_rows(pages), "landed")
    flagged = P.kept_page_flags(rows.where("page_issue IS NULL").repartition("fetch_id"))
    P.observations(flagged).write.mode("overwrite").parquet(f"{path}/observations")
    aside = rows.select("page_id", "position", P.landed_issue().alias("reason"), "date")
    aside.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{path}/quarantine")


def land_quotes(fx_pages: DataFrame, path: str) -> None:
    """Writes two tables under `path`, replacing earlier ones: `quotes`, the typed
    daily quotes, and `quarantine`, unusable responses and entries."""
    quotes = fx.clean_rates(fx.fx_flatten(fx_pages)).drop("rate_text")
    quotes.write.mode("overwrite").parquet(f"{path}/quotes")
    fx.fx_quarantine(fx_pages).write.mode("overwrite").parquet(f"{path}/quarantine")


def check_schema(found: StructType, expected: StructType) -> None:
    """Raises ValueError with every column that is missing or has another type.
    Further columns are no error."""
    types = {f.name: f.dataType for f in found}
    wrong = [f"{f.name}: {types[f.name].simpleString() if f.name in types else 'missing'}, not {f.dataType.simpleString()}"
             for f in expected if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError("unexpected columns: " + "; ".join(wrong))


def bulk_panel_store(spark: SparkSession, path: str, buckets: int = 64) -> KeyedStore:
    """The stored bulk panel: a row per entity and year, the newest file wins. A
    load rewrites the buckets that it touches, so choose `buckets` for some 100
    MB in each."""
    return KeyedStore(spark, path, ["entity_code", "year"], ["loaded_at", "source_file"], buckets)


def load_bulk_panel(files: DataFrame, store: KeyedStore) -> None:
    """Merges the rows of delivered files into the stored panel, after a check of
    their schema. Loading a file again changes nothing."""
    check_schema(files.schema, PANEL_ROWS)
    store.upsert(files.select(*PANEL_ROWS.fieldNames()))
