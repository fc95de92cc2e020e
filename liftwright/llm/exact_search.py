"""Exact nearest rows by inner product, pruned with segment statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwright.session import ensure_checkpoint_dir

# Queries sent to all tasks at once; more queries are searched block by block.
BLOCK = 8192
# Numbers of segments a vector is cut into, coarse to fine.
RESOLUTIONS = (1, 4, 16)


def matrices(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Positions and values of the usable vectors, by length: those without null, NaN or infinite components."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    found = {}
    for n in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == n)
        flat = vectors.take(pa.array(at)).flatten()
        values = pc.fill_null(flat.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False).reshape(-1, n)
        good = np.isfinite(values).all(1)
        if good.any():
            found[n] = at[good], values[good]
    return found


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row, each segment's mean and deviation, scaled so that products of rows add up segment by segment."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    size = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / size
    spread = np.sqrt(np.maximum(np.add.reduceat(x * x, cuts[:-1], axis=1) / size - mean * mean, 0))
    return np.concatenate([mean, spread], axis=1) * np.sqrt(np.concatenate([size, size]))


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """For each query its k best rows by inner product, as (query position, row id, score); ties go to smaller ids.

    In any segment the product of two vectors is at most (mean x mean +
    deviation x deviation) x length. The sum of these bounds shrinks as segments get
    finer. A row leaves as soon as its bound is below the k-th best score known
    so far; rows left after the finest bound are scored exactly.
    """
    order = np.lexsort((row_ids, -(rows * rows).sum(1)))  # long vectors first: high scores early
    rows, row_ids = rows[order], row_ids[order]
    levels = [(statistics(queries, s), statistics(rows, s)) for s in RESOLUTIONS]
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        scores, ids = np.empty(0, rows.dtype), np.empty(0, row_ids.dtype)
        start, step = 0, 256
        while start < len(rows):
            left = np.arange(start, min(start + step, len(rows)))
            left = left[row_ids[left] != own]
            if len(scores) == k:
                for of_query, of_rows in levels:
                    bound = of_rows[left] @ of_query[q]
                    left = left[bound + 1e-9 * np.abs(bound) + 1e-6 >= scores[-1]]
            scores = np.concatenate([scores, rows[left] @ query])
            ids = np.concatenate([ids, row_ids[left]])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]
            start, step = start + step, min(step * 4, 16384)
        yield from zip([q] * len(ids), ids.tolist(), scores.tolist())


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``, exactly.

    Components x are first turned into floor(scale * x), so scores are whole
    numbers. A row is no candidate for a query of its own id, nor one of another
    length. Vectors that are null, empty or hold null or non-finite components
    take no part. Returns query_id, rank (from 1), ``id_col`` and score; ties go
    to the smaller id, repeated rows count each; a query id that repeats is asked once. Queries are read in blocks of
    `BLOCK` rows, each compared with all vectors in one pass and finished before the next is read.
    """
    spark = vectors.sparkSession
    picked = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    asked = query_rows(queries, id_col, vector_col)

    def search(block: pa.Table) -> tuple[DataFrame, Broadcast]:
        sent = spark.sparkContext.broadcast(block)

        def run(batches):
            ids = sent.value.column("id").to_numpy()
            asked = {n: (ids[at], np.floor(scale * x)) for n, (at, x) in matrices(sent.value.column("vector").combine_chunks()).items()}
            for batch in batches:
                own = batch.column(0).to_numpy(zero_copy_only=False)
                for n, (at, x) in matrices(batch.column(1)).items():
                    if n in asked:
                        query_ids, q = asked[n]
                        found = list(best(q, query_ids, np.floor(scale * x), own[at], k))
                        at, ids_, scores = map(np.array, zip(*found)) if found else ([], [], [])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query_ids[np.array(at, int)]), pa.array(ids_, pa.int64()), pa.array(np.array(scores, np.int64))],
                            ["query_id", "id", "score"])

        return picked.where("id is not null").mapInArrow(run, "query_id bigint, id bigint, score bigint"), sent

    best_first = search_in_blocks(asked, search, [F.desc("score"), F.col("id")], k, "bigint")
    return best_first.select("query_id", "rank", F.col("id").alias(id_col), "score")


def search_in_blocks(asked: DataFrame, search: Callable[[pa.Table], tuple[DataFrame, Broadcast]], order: Sequence[Column], k: int,
                     score: str) -> DataFrame:
    """query_id, id, score and rank of the first k rows in ``order`` for every query, one block of queries after the other.

    ``search`` returns what it finds for a block and the queries it has sent to all
    tasks. A block's result is stored and its queries are dropped before the next is read, so driver and
    tasks hold one block, however many queries there are.
    """
    spark = asked.sparkSession
    ensure_checkpoint_dir(spark)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    done = [spark.createDataFrame([], f"query_id bigint, id bigint, score {score}, rank int")]
    for block in blocks(asked):
        found, sent = search(block)
        done.append(found.withColumn("rank", rank).where(F.col("rank") <= k).checkpoint())
        sent.destroy()
    return reduce(DataFrame.union, done)


def query_rows(queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row (id, vector) for each query id; of several vectors under one id the smallest is asked."""
    rows = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def blocks(rows: DataFrame):
    """The rows as Arrow tables of at most about `BLOCK` rows, one after the other."""
    parts = -(-rows.count() // BLOCK)
    for i in range(parts):
        yield rows.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i).toArrow()
