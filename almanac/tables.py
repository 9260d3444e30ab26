"""Loading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from almanac import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from `root` with its declared schema (no inference)."""
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; a local temporary
    folder is set only when the session names none (local runs and tests)."""
    configured = checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    import tempfile
    local = tempfile.mkdtemp(prefix="almanac-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read
    it back.

    Used for an expensive intermediate that several branches of one plan read
    (parsed page records): it is computed once instead of once per branch,
    and its lineage is cut, so a lost executor re-reads the saved copy rather
    than re-parsing the raw pages. A Parquet write computes the rows once,
    where an eager RDD checkpoint would compute them twice.
    """
    import uuid

    base = ensure_checkpoint_dir(df.sparkSession)
    path = os.path.join(base, "materialized", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package (this one by default) importable by the Python
    workers, once per Spark application, as `--py-files` does at submit time:
    it is zipped into a local temporary file that `addPyFile` sends to every
    executor. Steps that run Python on executors call this before planning."""
    import shutil
    import tempfile

    package = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package)
    if key in _SHIPPED:
        return
    if os.path.isdir(package):  # else it was itself imported from a shipped zip
        name = os.path.basename(package)
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="almanac-py-"), name), "zip",
                                      os.path.dirname(package), name)
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
