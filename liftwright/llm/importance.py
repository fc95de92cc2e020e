"""Draw documents that look like a target collection, by importance weights on hashed word runs."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.ascii_words import split_words
from liftwright.llm.words import slices
from liftwright.operators.ranking import running_totals

# Longer features (text without separators) are too rare to fill a matrix; the library sums them up one by one.
LONGEST_COLUMNS = 128


def _crc_table() -> np.ndarray:
    """The checksum of every single byte, eight shifts of the reversed CRC-32 polynomial each."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(features: pa.Array) -> np.ndarray:
    """CRC-32 of every byte string, computed for all strings of one length together.

    The strings of a length form a matrix with a row for each; its columns update
    all their checksums at once, and the results are scattered back to their places.
    """
    lengths = pc.binary_length(features).to_numpy(zero_copy_only=False)
    out = np.zeros(len(features), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        same = features.take(pa.array(at))
        length = int(lengths[at[0]]) if len(at) else 0
        if length > LONGEST_COLUMNS:
            out[at] = [zlib.crc32(f) for f in same.to_pylist()]
        elif length:
            matrix = np.frombuffer(same.buffers()[2], np.uint8)[: len(at) * length].reshape(-1, length)
            crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
            out[at] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def hashed_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``longest`` consecutive words, and the number of words of each text."""
    words = split_words(texts)
    counts = np.diff(words.offsets.to_numpy())
    flat, text = words.flatten(), np.repeat(np.arange(len(texts)), counts)
    owners, found = [], []
    for n in range(1, longest + 1):
        starts = max(len(text) - n + 1, 0)
        whole = text[:starts] == text[n - 1 :][:starts]  # runs don't cross texts
        runs = pc.binary_join_element_wise(*[flat[i : i + starts].filter(pa.array(whole)) for i in range(n)], pa.scalar(b" ", pa.binary()))
        table = runs.dictionary_encode()
        owners.append(text[:starts][whole])
        found.append((checksums(table.dictionary) % buckets).astype(np.int64)[table.indices.to_numpy()])
    return np.concatenate(owners), np.concatenate(found), counts


def _texts(rows: DataFrame, text_col: str, *others) -> DataFrame:
    return rows.select(F.col(text_col).cast("string").alias("_text"), *others)


def bucket_counts(rows: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How often the features of all texts fall into each bucket; a task sends at most one row for each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                total += np.bincount(hashed_runs(part.column(0), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = _texts(rows, text_col).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier the target holds it than the source: 1000 times the log ratio, rounded down.

    Every bucket counts once more than seen, so none has a share of zero.
    """
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)))) for a, b in zip(source, target)], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_features and weight of every document.

    Features are all runs of 1 to ``longest`` consecutive words, repeats counted,
    hashed into ``buckets``; the weight is the sum of their buckets' gains (0 for a text without
    words, null included). Repeated rows and rows without an id stay.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                owner, bucket, words = hashed_runs(part.column(0), longest, buckets)
                weight = np.zeros(len(part), np.int64)
                np.add.at(weight, owner, gains[bucket])
                features = np.bincount(owner, minlength=len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(words.astype(np.int64)), pa.array(features), pa.array(weight)], [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _texts(docs, text_col, id_col).mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` percent of the documents without replacement, so that they resemble ``target``.

    Each weight gets Gumbel noise fixed by ``seed`` and the id; the highest sums
    are drawn. Only documents of ``least_words`` or more words take part. Returns
    the columns of `importance_weights`, score, and rank: 1, 2, 3... for drawn documents, null for all others.
    Ties go to the smaller id; among equal rows, which is drawn makes no difference. An empty table gives no rows, an
    empty target favours rare words.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = importance_weights(docs, target, longest, buckets, id_col, text_col).withColumn("score", F.col("weight") + noise).checkpoint()
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = running_totals(scored.where(able), [F.desc("score"), F.col(id_col).asc()], position_col="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
