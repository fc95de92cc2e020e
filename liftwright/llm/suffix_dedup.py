"""Remove long byte strings that occur more than once, found with an index of suffix arrays.

A string of ``match`` bytes that repeats holds a sampled suffix: of the
`HEAD`-byte strings in it, the one with the lowest hash is sampled, and every
copy samples the same one. So an index of about one suffix for 180 bytes finds all
repeats. It is kept as levels of sorted suffixes. A new batch of documents gets a
suffix array of its own, is merge-scanned against every level, and levels of
equal size are merged, so each suffix is rewritten only a logarithmic number of times.

The scans say which suffixes share their first bytes. How far each match
reaches is then settled exactly, in `repeated_starts`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from xxhash import xxh3_64_intdigest

from liftwright.llm.words import slices
from liftwright.session import new_run_dir

HEAD = 32
# Tables of up to this many short rows are sent to all tasks; larger ones are joined by a shuffle.
SENT_ROWS = 1_000_000
# Texts are sampled in runs of about this many bytes; sampling needs some 80 times as much memory.
SAMPLED_BYTES = 1 << 20
# Windows settled at once before they are looked at one by one.
STEP = 16
KEY = ["doc_a", "doc_b"]  # 96 bits that stand for a document: its id and text
HEADS = ["head", "core"]
UNIT = [*KEY, "anchor", "first", "last"]
UNIT_SCHEMA = "doc_a bigint, doc_b int, anchor int, first int, last int"


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, computed once and written below ``folder``."""
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _sized(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written once, and sent to all tasks of the next join if they are few."""
    rows = _stored(rows, folder)
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _keyed(docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    rest = {f"rest_{i}": F.col(c) for i, c in enumerate(keep)}
    rows = docs.select(F.col(id_col).alias("id"), text, *[c.alias(n) for n, c in rest.items()])
    return rows.select(F.xxhash64("id", "text").alias("doc_a"), F.hash("text", "id").alias("doc_b"), "id", "text", *rest)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the `HEAD` bytes from each position on, built by doubling."""
    out, size, power = data.astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
    while size < HEAD:
        out = out[:-size] * np.uint64(power) + out[size:]
        size, power = size * 2, power * power % (1 << 64)
    out *= np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from running minima to the next and from the last multiple of it."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def sampled(data: bytes, ends: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled suffixes of texts laid end to end: their position, and the first and last window that sampled them.

    Windows are the ``match``-byte strings inside a text. Of equal hashes the
    first counts, so a window's choice depends on nothing outside it.
    """
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < match:
        return (np.empty(0, np.int64),) * 3
    hashes = _hashes(raw)
    low = np.uint64((1 << 31) - 1)
    chosen = _lowest(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), match - HEAD + 1) & low
    sizes = np.diff(ends, prepend=0)
    inside = np.arange(len(chosen)) + match <= np.repeat(ends, sizes)[: len(chosen)]
    doc = np.repeat(np.arange(len(ends)), sizes)[: len(chosen)]
    turns = (np.diff(chosen) != 0) | (np.diff(inside) != 0) | (np.diff(doc) != 0)
    first = np.flatnonzero(np.concatenate([[True], turns]))
    last = np.append(first[1:], len(chosen)) - 1
    kept = inside[first]
    return chosen[first][kept].astype(np.int64), first[kept], last[kept]


def suffixes(keyed: DataFrame, match: int) -> DataFrame:
    """Sampled suffixes of all texts and where they are.

    ``head`` is the first 8 bytes as a number that sorts like them, ``core`` a
    hash of the first `HEAD` bytes, ``whole`` a hash of all bytes in the windows.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SAMPLED_BYTES):
                texts = [t.encode() for t in part.column(2).to_pylist()]
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
                anchor, first, last = sampled(data, ends, match)
                doc = np.searchsorted(ends, first, "right")
                places = zip(anchor.tolist(), first.tolist(), last.tolist())
                whole = [_signed(xxh3_64_intdigest(data[f : e + match], (a - f) << 16 | a - e)) for a, f, e in places]
                at = anchor - (ends - np.diff(ends, prepend=0))[doc]
                move = at - anchor
                core = [_signed(xxh3_64_intdigest(data[a : a + HEAD])) for a in anchor.tolist()]
                head = np.frombuffer(data, np.uint8)[anchor[:, None] + np.arange(8)].copy().view(">u8").ravel() ^ np.uint64(1 << 63)
                yield pa.RecordBatch.from_pydict({
                    "head": head.astype(np.uint64).view(np.int64), "core": pa.array(core, pa.int64()), "whole": pa.array(whole, pa.int64()),
                    "doc_a": part.column(0).take(pa.array(doc)), "doc_b": part.column(1).take(pa.array(doc)),
                    "anchor": at.astype(np.int32), "first": (first + move).astype(np.int32), "last": (last + move).astype(np.int32),
                })

    return keyed.select(*KEY, "text").mapInArrow(run, f"head bigint, core bigint, whole bigint, {UNIT_SCHEMA}")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class SuffixIndex:
    """Suffix arrays of all documents added so far, in levels whose sizes double."""

    def __init__(self, spark: SparkSession, folder: str, match: int = 400):
        self.spark, self.folder, self.match = spark, folder, match
        self.levels: list[tuple[int, str]] = []  # batches held, path
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/array-{self.written:04d}"
        rows.repartitionByRange("head", "core", "doc_a").sortWithinPartitions("head", "core").write.parquet(path)
        return path

    def add(self, keyed: DataFrame) -> DataFrame:
        """Index a batch; returns the beginnings (head, core) that it shares with a level or holds more than once."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels[-2:]
            self.levels[-2:] = [(2 * size, self._write(self.spark.read.parquet(a, b)))]
        path = self._write(suffixes(keyed, self.match))
        own = self.spark.read.parquet(path).groupBy(*HEADS).count()
        found = [own.where("count > 1").select(*HEADS)]
        for _, level in self.levels:
            found.append(self.spark.read.parquet(level).select(*HEADS).distinct().join(own, HEADS, "left_semi"))
        self.levels.append((1, path))
        return _stored(reduce(DataFrame.union, found), self.folder)

    def suffixes(self) -> DataFrame:
        return self.spark.read.parquet(*(path for _, path in self.levels))


def _recurring(units: DataFrame, folder: str) -> DataFrame:
    """The units whose core occurs more than once; windows of all others occur nowhere else."""
    several = units.groupBy("core").agg(F.sum("copies").alias("n")).where("n > 1").select("core")
    return _stored(units.join(_sized(several, folder), "core", "left_semi"), folder)


def _settle(units: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split units (runs of windows of one document) into those that repeat as a whole and those still open.

    ``core`` stands for the bytes that all windows of a unit share, ``whole``
    for all bytes in them, ``copies`` for how many such units there are. If a
    pair of both occurs twice, all its windows repeat; with 128 bits, chance
    matches, which would cut text, are out of the question. If a core has several
    wholes, some windows may repeat: one unit of each whole stays open.
    """
    place = F.min(F.struct(*UNIT)).alias("unit")
    grouped = _stored(units.groupBy("core", "whole").agg(F.sum("copies").alias("copies"), place), folder)
    repeated = units.join(_sized(grouped.where("copies > 1").select("core", "whole"), folder), ["core", "whole"], "left_semi")
    mixed = grouped.groupBy("core").count().where("count > 1").select("core")
    return repeated.select(*UNIT), grouped.join(_sized(mixed, folder), "core", "left_semi").select("unit.*", "copies")


def _split(regions: DataFrame, match: int, step: int) -> DataFrame:
    """Cut units into units of ``step`` windows, aligned to the sampled suffix; ``region`` holds the bytes from ``origin`` on."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 400) for i in range(0, len(batch), 400)):
                out = []
                columns = (part.column(c).to_pylist() for c in (*UNIT, "copies", "origin", "region"))
                for a, b, anchor, first, last, copies, origin, region in zip(*columns):
                    at = anchor - origin
                    for k in range((anchor - last) // step, (anchor - first) // step + 1):
                        low, high = max(first, anchor - k * step - step + 1), min(last, anchor - k * step)
                        core = region[at - k * step : at - k * step - step + 1 + match]
                        whole = region[low - origin : high - origin + match]
                        span = (anchor - low) << 16 | anchor - high
                        out.append((_signed(xxh3_64_intdigest(core, k)), _signed(xxh3_64_intdigest(whole, span + 1)), a, b, anchor, low, high, copies))
                kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.int64()]
                names = ["core", "whole", *UNIT, "copies"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 8, kinds)], names)

    return regions.select(*UNIT, "copies", "origin", "region").mapInArrow(run, f"core bigint, whole bigint, {UNIT_SCHEMA}, copies bigint")


def repeated_starts(keyed: DataFrame, found: DataFrame, match: int, folder: str) -> DataFrame:
    """Runs of windows (first to last, by document) that occur anywhere else.

    ``found`` holds the suffixes that share their head with another. Most belong
    to units that repeat as a whole. The rest lie where a repeat begins or ends;
    they are cut into runs of `STEP` windows and these, where still open, into single windows.
    """
    whole, still = _settle(found.drop("head").withColumn("copies", F.lit(1).cast("long")), folder)
    size = F.col("last") - F.col("first") + match
    # Bytes, not characters: positions count bytes.
    region = F.substring(F.encode("text", "UTF-8"), F.col("first") + 1, size)
    still = _stored(still, folder)
    texts = keyed.select(*KEY, "text").join(_sized(still.select(*KEY).distinct(), folder), KEY, "left_semi")
    regions = _stored(texts.join(still, KEY).select(*UNIT, "copies", F.col("first").alias("origin"), region.alias("region")), folder)
    runs, still = _settle(_recurring(_split(regions, match, STEP), folder), folder)
    texts = regions.select(*KEY, "anchor", "origin", "region")
    single, _ = _settle(_recurring(_split(texts.join(_sized(still, folder), [*KEY, "anchor"]), match, 1), folder), folder)
    return reduce(DataFrame.union, [whole, runs, single])


def _spans(starts: DataFrame, match: int) -> DataFrame:
    """For each document, the runs of windows whose bytes overlap or adjoin, joined; each run is first << 32 | last."""
    in_order = Window.partitionBy(*KEY).orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + match, F.lit(True)).cast("int")
    longest = starts.groupBy(*KEY, "first").agg(F.max("last").alias("last"))  # rows that repeat have the same runs
    runs = longest.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    joined = runs.groupBy(*KEY, "run").agg(F.min("first").cast("long").alias("first"), F.max("last").alias("last"))
    return joined.groupBy(*KEY).agg(F.collect_list(F.shiftleft("first", 32) + F.col("last")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", match: int = 400, batches: int = 4,
                   keep: Sequence[str] = (), characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a ``match``-byte string which also starts elsewhere, in any document or the same.

    Texts are UTF-8 bytes, null counts as empty; matches never cross documents.
    All copies are cut, the first too, judged on the texts as given. Documents
    enter the index in ``batches`` batches. Returns per row ``id_col``,
    n_bytes, n_removed, n_spans (maximal runs cut) and kept, the remaining
    bytes, which may begin or end inside a character; with ``characters``, one that is
    cut in part goes as a whole. A repeated row is another document. Of the other columns, those named in ``keep`` follow unchanged.
    """
    if match < HEAD + STEP:
        raise ValueError(f"matches of under {HEAD + STEP} bytes cannot be sampled")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "suffixes")
    keyed = _keyed(docs, id_col, text_col, keep)
    index = SuffixIndex(spark, folder, match)
    heads = [index.add(keyed.where(F.pmod("doc_a", F.lit(batches)) == i)) for i in range(batches)]
    # The core covers the head, so it is enough to find a suffix by.
    cores = reduce(DataFrame.union, heads).select("core").distinct()
    found = _stored(index.suffixes().join(_sized(cores, folder), "core", "left_semi"), folder)
    spans = _stored(_spans(repeated_starts(keyed, found, match, folder), match), folder)
    few = (spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0) <= SENT_ROWS

    def run(batches_):
        for batch in batches_:
            for part in slices(batch, "text"):
                rows = [_cut((t or "").encode(), s or [], match, characters) for t, s in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, *part.columns[3:]], names)

    schema = StructType().add(id_col, docs.schema[id_col].dataType)
    schema = schema.add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())
    for column in keep:
        schema = schema.add(column, docs.schema[column].dataType)
    names = schema.names
    rest = [f"rest_{i}" for i in range(len(keep))]
    return keyed.join(F.broadcast(spans) if few else spans, KEY, "left").select("id", "text", "spans", *rest).mapInArrow(run, schema)


def _cut(data: bytes, spans: list[int], match: int, characters: bool = False) -> tuple[int, int, int, bytes]:
    """Sizes before and cut, number of runs cut, and what is left; a span is first << 32 | last."""
    kept, at, runs = [], 0, 0
    for first, last in (divmod(s, 1 << 32) for s in sorted(spans)):
        if first > at or not runs:
            kept.append(data[at:first])
            runs += 1
        at = max(at, last + match)
    kept.append(data[at:])
    if characters:  # pieces of valid text are broken at their ends only
        kept = [piece.decode(errors="ignore").encode() for piece in kept]
    left = b"".join(kept)
    return len(data), len(data) - len(left), runs, left
