"""Exact counts of word sequences in large corpora.

Words that occur often enough get numbers, and a sequence of up to four words is
packed into 64 or 128 bits. A counting quotient filter holds the counts: an
invertible permutation spreads the packed sequences evenly, the high bits
(quotient) give the place in the sorted filter and are stored as short gaps, the
other bits (remainder) are stored in full, and most counts take a byte. So the
filter is small and loses nothing. Every task fills its own, and filters of one
range of quotients are merged by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import chunks, mix
from almanac.tables import materialize, ship_package

#: Bytes of text whose distinct words are numbered together.
BLOCK = 1 << 23
#: Counters that a task holds at most, about, and words of a range.
HELD = 1 << 19
#: Bits of the table that rules out sequences with a rare part.
TABLE_BITS = 26

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_SALTS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D))
#: 0 inside a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of `mix`."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def permute(keys: list[np.ndarray]) -> list[np.ndarray]:
    """Spread keys of 64 bits (one array) or 128 bits (two) evenly."""
    if len(keys) == 1:
        return [mix(keys[0])]
    high, low = keys
    high = high ^ mix(low + _SALTS[0])
    low = low ^ mix(high + _SALTS[1])
    return [high ^ mix(low + _SALTS[2]), low]


def restore(keys: list[np.ndarray]) -> list[np.ndarray]:
    """The inverse of `permute`."""
    if len(keys) == 1:
        return [_unmix(keys[0])]
    high, low = keys
    high = high ^ mix(low + _SALTS[2])
    low = low ^ mix(high + _SALTS[1])
    return [high ^ mix(low + _SALTS[0]), low]


def tally(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    first = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
    return [k[first] for k in keys], np.add.reduceat(counts[order], first)


def _narrow(values: np.ndarray, kind: type) -> bytes:
    """Values in a short type; those that don't fit follow in full."""
    top = np.iinfo(kind).max
    return np.minimum(values, top).astype(kind).tobytes() + values[values >= top].astype(np.uint64).tobytes()


def _widen(data: bytes, n: int, kind: type) -> np.ndarray:
    short = np.frombuffer(data, kind, n)
    values = short.astype(np.uint64)
    values[short == np.iinfo(kind).max] = np.frombuffer(data, np.uint64, offset=short.nbytes)
    return values


def write_filter(keys: list[np.ndarray], counts: np.ndarray) -> dict:
    """A filter of permuted, distinct keys in order."""
    quotients = keys[0] >> _HALF
    return {"n": len(counts), "quotients": _narrow(np.diff(quotients, prepend=np.uint64(0)), np.uint16),
            "remainders": (keys[0] & _LOW).astype(np.uint32).tobytes() + b"".join(k.tobytes() for k in keys[1:]),
            "counts": _narrow(counts, np.uint8)}


def read_filter(n: int, quotients: bytes, remainders: bytes, counts: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys and counts of a filter."""
    first = np.cumsum(_widen(quotients, n, np.uint16), dtype=np.uint64) << _HALF | np.frombuffer(remainders, np.uint32, n)
    rest = np.frombuffer(remainders, np.uint64, offset=4 * n)
    return [first, *(rest.reshape(-1, n) if n else [])], _widen(counts, n, np.uint8)


def code_words(texts: list[bytes | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of the words of `texts` in order, the distinct words and how often
    each occurs. Word i has code i + 1; a 0 stands between pieces."""
    data = b"\n".join([t or b"" for t in texts]).lower() + b"\n"
    buffer = np.frombuffer(data, np.uint8)
    kind = _KIND[buffer]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(buffer[kind == 0])])
    coded = words.dictionary_encode()
    own = coded.indices.to_numpy()
    breaks = np.cumsum(np.diff(piece, prepend=-1) != 0)
    codes = np.zeros(len(own) + (int(breaks[-1]) if len(own) else 0), np.uint32)
    codes[np.arange(len(own)) + breaks] = own + 1
    return codes, coded.dictionary.cast(pa.binary()), np.bincount(own, minlength=len(coded.dictionary))


def _places(keys: list[np.ndarray]) -> np.ndarray:
    """Bits of the table that stand for permuted keys."""
    return (keys[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def pack(ids: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Sequences of `size` words that begin at `at`, two words in 64 bits."""
    words = [ids[at + i].astype(np.uint64) for i in range(size)] + [np.zeros(len(at), np.uint64)] * (size % 2)
    return [a << _HALF | b for a, b in zip(words[::2], words[1::2])]


def sequences(ids: np.ndarray, size: int, table: np.ndarray | None) -> list[np.ndarray]:
    """Permuted sequences of `size` numbered words in `ids`, without those whose
    first or last words aren't in the table."""
    inside = ids > 0
    whole = inside[:max(len(ids) - size + 1, 0)].copy()
    for i in range(1, size):
        whole &= inside[i:i + len(whole)]
    at = np.flatnonzero(whole)
    if table is not None:
        for step in (0, 1):
            place = _places(permute(pack(ids, at + step, size - 1)))
            at = at[table[place >> 3] >> (place & 7) & 1 > 0]
    return permute(pack(ids, at, size))


def count_words(docs: DataFrame, group: str, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Numbers the words that occur `least` times or more in their group.

    Returns the groups with n (all word occurrences), the numbered words (group,
    word, f, id), and blocks of text whose words are coded within the block,
    along with their words. Nothing holds the whole vocabulary.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch.to_pandas(), "_text", BLOCK):
                for name, own in part.groupby("group", sort=False):
                    codes, words, counts = code_words(list(own["_text"]))
                    n = len(words)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n + 1, block)), pa.repeat(name, n + 1), pa.array([codes.tobytes(), *[None] * n], pa.binary()),
                        pa.concat_arrays([pa.nulls(1, pa.binary()), words]), pa.array(np.arange(n + 1, dtype=np.int32)),
                        pa.array(np.append(0, counts))], names=["block", "group", "codes", "word", "code", "f"])
                    block += 1

    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col("text").cast("binary").alias("_text"))
    coded = materialize(texts.mapInArrow(cut, "block long, group string, codes binary, word binary, code int, f long"), "coded")
    words = coded.where("word IS NOT NULL")
    groups = words.groupBy("group").agg(F.sum("f").alias("n"))
    often = materialize(words.groupBy("group", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "frequent-words")
    # Numbers without gaps: the words of a partition follow those of the one before. One row for each partition.
    first, starts = 1, []
    for part, n in sorted(often.groupBy("part").agg(F.max("row") + 1).collect()):
        starts.append((part, first))
        first += n
    if first >> 32:
        raise ValueError("over four billion words are frequent: raise the least count")
    starts = docs.sparkSession.createDataFrame(starts, "part int, first long")
    often = materialize(often.join(F.broadcast(starts), "part").select("group", F.col("word").cast("string"), "f", (F.col("first") + F.col("row")).alias("id")), "numbered-words")
    return groups, often, coded


def number_blocks(coded: DataFrame, often: DataFrame) -> DataFrame:
    """The blocks of `count_words` with the numbers of the words (ids). Other
    words are 0, as are the places between pieces."""
    def number(block: pa.Table, numbers: pa.Table) -> pa.Table:
        codes = np.frombuffer(block["codes"][0].as_py(), np.uint32)
        ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
        ids[numbers["code"].to_numpy()] = numbers["id"].to_numpy()
        return pa.table({"ids": pa.array([ids[codes].tobytes()], pa.binary())})

    numbers = coded.where("word IS NOT NULL").select("block", "group", F.col("word").cast("string"), "code").join(
        often.select("group", "word", "id"), ["group", "word"]).select(F.col("block").alias("own"), "code", "id")
    blocks = coded.where("codes IS NOT NULL").select("block", "codes")
    return materialize(blocks.groupBy("block").cogroup(numbers.groupBy("own")).applyInArrow(number, "ids binary"), "blocks")


def count_sequences(blocks: DataFrame, size: int, least: int, ranges: int, table: np.ndarray | None) -> DataFrame:
    """Sequences of `size` numbered words that occur `least` times or more: ids,
    f and place (their bit in the table for longer ones)."""
    held = None if table is None else blocks.sparkSession.sparkContext.broadcast(table)
    kept = pa.schema([("range", pa.int64()), ("n", pa.int64()), ("quotients", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[list[np.ndarray], np.ndarray]] = []

        def joined() -> tuple[list[np.ndarray], np.ndarray]:
            keys, counts = zip(*waiting)
            waiting.clear()
            return tally([np.concatenate(k) for k in zip(*keys)], np.concatenate(counts))

        def filters() -> pa.RecordBatch:
            keys, counts = joined()
            own = ((keys[0] >> _HALF) * np.uint64(ranges) >> _HALF).astype(np.int64)
            cuts = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
            return pa.RecordBatch.from_pylist([{"range": int(own[a]), **write_filter([k[a:b] for k in keys], counts[a:b])} for a, b in zip(cuts, cuts[1:])], kept)

        for batch in batches:
            for data in batch["ids"]:  # read in place
                ids = np.frombuffer(data.as_buffer(), np.uint32)
                for a in range(0, len(ids), HELD // 2):  # a slice and the words that its last sequences reach into
                    keys = sequences(ids[a:a + HELD // 2 + size - 1], size, held and held.value)
                    waiting.append(tally(keys, np.ones(len(keys[0]), np.int64)))
                    if sum(len(x) for _, x in waiting) >= HELD:
                        waiting.append(joined())
                        if len(waiting[0][1]) >= HELD // 2:
                            yield filters()
        if waiting:
            yield filters()

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        keys, counts = zip(*(read_filter(*x) for x in filters[["n", "quotients", "remainders", "counts"]].itertuples(index=False, name=None)))
        keys, counts = tally([np.concatenate(k) for k in zip(*keys)], np.concatenate(counts))
        often = counts >= least
        keys = [k[often] for k in keys]
        words = np.stack([half for k in restore(keys) for half in (k >> _HALF, k & _LOW)], axis=1)[:, :size]
        return pd.DataFrame({"ids": pd.Series(list(words.astype(np.int64)), dtype=object), "f": counts[often].astype(np.int64), "place": _places(keys)})

    filters = blocks.mapInArrow(fill, "range long, n long, quotients binary, remainders binary, counts binary")
    return materialize(filters.groupBy("range").applyInPandas(merge, "ids array<long>, f long, place long"), "sequences")


def read_table(found: DataFrame) -> np.ndarray:
    """A table of fixed size with the bits of all sequences found. Two sequences
    may share a bit, so it rules out rare ones but confirms none."""
    place = F.col("place") + 1
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    size = 1 << 12  # bytes of a bitmap
    for number, bits in found.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        table[(number - 1) * size:number * size] = np.frombuffer(bits, np.uint8)
    return table


def frequent_sequences(docs: DataFrame, group: str = "lang", longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Sequences of 1 to `longest` (at most 4) words that occur `least` times or
    more in the texts of a group, with exact counts.

    `docs` has the columns `group` and text. Words are in lower case (A-Z), end
    at spaces and tabs, and a sequence stays between line breaks and the marks
    .,;:!? on both sides. A null group is `und`; a null text has no words; every
    repeated row counts. Other columns aren't read.

    Returns the groups (group, n: all word occurrences) and the sequences
    (group, words, f).
    """
    ship_package(docs.sparkSession)
    groups, often, coded = count_words(docs, group, least)
    blocks = number_blocks(coded, often)
    total = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found, table = [], None
    for size in range(2, longest + 1):
        found.append(count_sequences(blocks, size, least, max(16, total // HELD), table))
        table = read_table(found[-1])
    numbers = often.select("id", "group", "word")
    result = often.select("group", F.array("word").alias("words"), "f")
    for size, own in enumerate(found, 2):
        spread = own.select("f", "ids", F.posexplode("ids").alias("at", "id")).join(numbers, "id")
        word = F.array_sort(F.collect_list(F.struct("at", "word")))
        named = spread.groupBy("ids").agg(F.first("group").alias("group"), word.alias("named"), F.first("f").alias("f"))
        result = result.union(named.select("group", F.col("named.word").alias("words"), "f"))
    return groups, materialize(result, "phrases")
