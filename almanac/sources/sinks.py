"""File sinks."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.tables import ship_package

# CSV options that keep text exactly: quotes doubled, nulls as empty fields and
# empty text as "", no trimming of leading or trailing white space.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# When reading, a null is told from an empty text by a value that no field holds.
# Only a line feed ends a line, so that files are read in parts.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00", "lineSep": "\n", "mode": "FAILFAST"}


def _copy_to(file: str, part: str, position: int) -> None:
    with open(part, "rb") as source, open(file, "r+b") as target:
        target.seek(position)
        shutil.copyfileobj(source, target, 1 << 22)


def _join_files(spark: SparkSession, head: str, folder: str) -> None:
    """Append the files of `folder`, in the order of their names, to the file
    `head`. Each is copied to its place by a task of its own, into a new file
    that takes the place of `head` once it is whole."""
    joined, position, copies = os.path.join(folder, "_joined"), os.path.getsize(head), []
    shutil.copyfile(head, joined)
    for name in sorted(x for x in os.listdir(folder) if x.endswith(".csv")):
        copies.append((joined, os.path.join(folder, name), position))
        position += os.path.getsize(copies[-1][1])
    if copies:
        ship_package(spark)
        spark.sparkContext.parallelize(copies, len(copies)).foreach(lambda copy: _copy_to(*copy))
    checksum = os.path.join(os.path.dirname(head), f".{os.path.basename(head)}.crc")
    if os.path.exists(checksum):  # that of the header alone
        os.remove(checksum)
    os.replace(joined, head)


def write_single_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Replace `path` with one CSV file holding the rows of `df` in `order`.

    In a local or mounted folder, which all machines share, every task writes
    its range of the order, and the ranges are then joined side by side, so no
    task handles the whole file. Other stores take a file from one writer only:
    there one task writes it all.
    """
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = df.orderBy(*order)
    if files.getUri().getScheme() != "file":
        rows.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return
    folder = files.makeQualified(target).toUri().getPath()
    ranges = f"{folder}-{uuid.uuid4().hex}"
    rows.write.options(**{**CSV_OPTIONS, "header": "false"}).csv(f"file://{ranges}")
    try:
        df.limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        head, = (x for x in os.listdir(folder) if x.endswith(".csv"))
        _join_files(spark, os.path.join(folder, head), ranges)
    finally:
        shutil.rmtree(ranges)


def _records(lines: DataFrame) -> DataFrame:
    """Number and text of each CSV record of a file, from its lines with `block`,
    the start of the part of the file that a line was read with, and `at`, which
    orders the lines of a part.

    A line goes on with the record before it if an odd number of quotes stands
    before it. That is counted within each part, and only the counts of the
    parts are carried from one to the next.
    """
    in_block = Window.partitionBy("block").orderBy("at")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.withColumn("_quotes", F.regexp_count("value", F.lit('"')))
    counted = quotes.withColumn("_odd", F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2)
    blocks = counted.groupBy("block").agg(F.sum("_quotes").alias("_quotes"), F.count_if(F.col("_odd") == 0).alias("_even"), F.count_if(F.col("_odd") == 1).alias("_uneven"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part of the file
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
    begun = F.sum(F.when(F.col("_open") == 0, F.col("_even")).otherwise(F.col("_uneven"))).over(earlier)
    known = counted.join(F.broadcast(blocks.select("block", "_open", F.coalesce(begun, F.lit(0)).alias("_begun"))), "block")
    begins = F.when(F.col("_odd") == F.col("_open"), 1).otherwise(0)
    number = F.col("_begun") + F.sum(begins).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    return known.withColumn("number", number).groupBy("number").agg(F.array_join(parts["value"], "\n").alias("record"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by `write_single_csv` with an explicit schema, in the
    order of the file and by many tasks. Texts may hold line breaks; then the
    lines of a record are put together first."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    if lines.where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty():
        return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    records = _records(lines).where("number > 1").orderBy("number")  # the first is the header
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv("record", columns, READ_OPTIONS).alias("_row")).select("_row.*")
