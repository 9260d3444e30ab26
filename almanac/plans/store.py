"""Stored keyed tables: merge new rows into a Parquet table by key without
rewriting it whole.

The table is cut into hash buckets of its key. A merge reads only the buckets
its new rows touch and writes their merged rows to a new folder. A small version
file then names the folder of every bucket, and appears in one rename. A run
that stops before leaves the table as it was, and running it again gives the
same rows. Folders of older versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.operators.clean import latest_per_key

BUCKET = "_bucket"
#: Names the folder of a bucket; the bucket number is also a column of its rows.
FOLDER = "_folder"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class KeyedStore:
    """A Parquet table with one row per key.

    `order` decides which row wins when a key is written again: the row with
    the greatest `order` tuple. With `replace_groups`, whole groups (for
    example all rows of an entity) are replaced instead of single keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 buckets: int = 64, bucket_by: Sequence[str] | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.buckets = buckets
        self.bucket_by = list(bucket_by or keys)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def _file(self, name: str = ""):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _current(self) -> tuple[int, dict[str, str], str | None]:
        """Number of the newest version, the folder of each bucket in it, and
        its schema; 0 for a table that isn't there."""
        path, files = self._file()
        names = [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []
        newest = max((x for x in names if x.startswith("version-")), default=None)
        if newest is None:
            return 0, {}, None
        path, files = self._file(newest)
        stream = files.open(path)
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return int(newest.removeprefix("version-")), found["buckets"], found["schema"]

    def _commit(self, number: int, buckets: dict[str, str], schema: str) -> None:
        path, files = self._file(f"_new-{uuid.uuid4().hex}")
        stream = files.create(path)
        stream.write(json.dumps({"buckets": buckets, "schema": schema}).encode())
        stream.close()
        if not files.rename(path, self._file(f"version-{number:012d}")[0]):
            raise RuntimeError(f"another run has written version {number} of {self.path}")

    def exists(self) -> bool:
        return self._current()[0] > 0

    def _rows(self, buckets: set[str] | None = None) -> DataFrame:
        _, folders, schema = self._current()
        used = sorted(f"{self.path.rstrip('/')}/{folder}/{FOLDER}={b}" for b, folder in folders.items() if buckets is None or b in buckets)
        kind = StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(kind).parquet(*used) if used else self.spark.createDataFrame([], kind)

    def read(self) -> DataFrame:
        return self._rows().drop(BUCKET)

    def _write(self, rows: DataFrame, replaced: set[str] | None = None) -> None:
        """Write `rows` to a new folder and make their buckets the current ones.
        The buckets of `replaced` that have no rows are emptied; without it, all
        others are."""
        number, folders, _ = self._current()
        folder = f"rows-{uuid.uuid4().hex}"
        rows.withColumn(FOLDER, F.col(BUCKET)).write.partitionBy(FOLDER).parquet(f"{self.path.rstrip('/')}/{folder}")
        path, files = self._file(folder)
        written = {x.getPath().getName().removeprefix(f"{FOLDER}=") for x in files.listStatus(path) if x.isDirectory()}
        written = {x for x in written if x.isdigit()}
        kept = {} if replaced is None else {b: f for b, f in folders.items() if b not in replaced}
        self._commit(number + 1, {**kept, **dict.fromkeys(written, folder)}, rows.schema.json())

    @staticmethod
    def _names(rows: DataFrame) -> set[str]:
        return {str(r[0]) for r in rows.select(BUCKET).distinct().collect()}

    def upsert(self, new: DataFrame) -> None:
        """Merge rows by key: the greatest `order` per key wins."""
        new = new.withColumn(BUCKET, self._bucket())
        touched: set[str] = set()
        if self.exists():
            touched = self._names(new)
            new = self._rows(touched).select(*new.columns).unionByName(new)
        self._write(latest_per_key(new, [*self.keys, BUCKET], self.order), touched)

    def replace_groups(self, new: DataFrame, group: Sequence[str], groups: DataFrame) -> None:
        """Replace all rows of the groups listed in `groups` with the rows of
        `new` (which may hold fewer or no rows for a group). The store must be
        bucketed by `group` (bucket_by) so a group lives in one bucket."""
        group = list(group)
        new = new.withColumn(BUCKET, self._bucket())
        touched = groups.select(*group).distinct().withColumn(BUCKET, self._bucket())
        buckets = self._names(touched.select(BUCKET).unionByName(new.select(BUCKET)))
        if self.exists():
            kept = self._rows(buckets).select(*new.columns).join(touched.select(*group), group, "left_anti")
            new = kept.unionByName(new)
        self._write(new, buckets)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(rows.withColumn(BUCKET, self._bucket()))
