"""Approximate nearest neighbours by multi-probe p-stable hashing."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.exact_search import matrices, query_rows, search_in_blocks

# Rows, about, from which each query's distance to its neighbours is estimated.
FIT_ROWS = 2000


def probe_order(fractions: np.ndarray, probes: int) -> list[list[tuple[int, int]]]:
    """The ``probes`` most promising perturbations of a bucket, best first.

    ``fractions`` says where in its cell the query lies in each projection. A
    neighbour is likelier in the next cell the closer that boundary is, so a set
    of steps (projection, -1 or +1) scores the sum of squared distances to the
    boundaries it crosses. Sets are made in ascending score from a heap, by
    shifting or extending the last step of the best set so far.
    """
    steps = sorted([(x * x, i, -1) for i, x in enumerate(fractions)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(fractions)])
    found: list[list[tuple[int, int]]] = [[]]
    heap = [(steps[0][0], (0,))]
    while heap and len(found) < probes:
        score, chosen = heappop(heap)
        last = chosen[-1]
        if len({steps[j][1] for j in chosen}) == len(chosen):
            found.append([steps[j][1:] for j in chosen])
        if last + 1 < len(steps):
            heappush(heap, (score - steps[last][0] + steps[last + 1][0], (*chosen[:-1], last + 1)))
            heappush(heap, (score + steps[last + 1][0], (*chosen, last + 1)))
    return found


class Tables:
    """The hash functions: in each table, ``projections`` random directions cut into cells of one width."""

    def __init__(self, length: int, tables: int, projections: int, width: float, seed: int = 7):
        rng = np.random.default_rng([seed, length])
        self.directions = rng.normal(size=(tables, length, projections)) / width
        self.shifts = rng.uniform(size=(tables, 1, projections))
        self.weights = rng.integers(1, 1 << 62, projections) | 1  # a cell's number is a wrapping weighted sum

    def places(self, x: np.ndarray) -> np.ndarray:
        """Table by row by projection: the place on each direction, in cells."""
        return x @ self.directions + self.shifts

    def probes(self, x: np.ndarray, count: int) -> np.ndarray:
        """Row by table by probe: the cells to visit."""
        places = self.places(x)
        cells = np.floor(places).astype(np.int64)
        own = cells @ self.weights
        out = np.empty((len(x), len(places), count), np.int64)
        for t, fractions in enumerate(places - cells):
            for i, f in enumerate(fractions):
                moves = [sum(int(self.weights[k]) * s for k, s in steps) for steps in probe_order(f, count)]
                moves += [0] * (count - len(moves))
                out[i, t] = own[t, i] + np.array([(m + (1 << 63)) % (1 << 64) - (1 << 63) for m in moves])
        return out


def _sample(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of about `FIT_ROWS` rows spread over the whole table, by length."""
    usable = vectors.where("vector is not null")
    picked = usable.where(F.pmod(F.xxhash64("id"), F.lit(max(usable.count(), 1))) < FIT_ROWS)
    rows = query_rows(picked, "id", "vector").toArrow().combine_chunks()
    found = matrices(rows.column("vector").combine_chunks())
    return {n: (rows.column("id").to_numpy()[at[x.any(1)]], x[x.any(1)]) for n, (at, x) in found.items()}


def reach(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Distance from each query to its k-th neighbour among some rows of the table; infinite if they are too few.

    Its k nearest of all rows lie no farther away. Distances that rounding may
    have made are raised to a millionth of the query's length.
    """
    out = np.full(len(queries), np.inf)
    norms = (x * x).sum(1)
    for i in range(0, len(queries) if len(x) >= k else 0, 512):
        some = queries[i : i + 512]
        own = (some * some).sum(1)
        squares = np.maximum(own[:, None] + norms - 2 * some @ x.T, 1e-12 * own[:, None])
        squares[query_ids[i : i + 512, None] == ids] = np.inf
        out[i : i + 512] = np.sqrt(np.partition(squares, k - 1, axis=1)[:, k - 1])
    return out


def near_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    tables: int = 8, projections: int = 8, width: float = 2.0, probes: int = 50) -> DataFrame:
    """About the k rows of ``vectors`` nearest to each row of ``queries`` by Euclidean distance.

    Every task hashes its own rows into ``tables`` tables, visits the ``probes``
    most promising cells of each for every query, and measures the exact distance to all
    rows found there; the nearest of all tasks are merged. A query's cells are at least ``width``
    times as wide as its distance to the k-th neighbour among about `FIT_ROWS` rows
    from all over the table, so they fit where rows lie close together and where
    they do not. If the visited cells hold fewer than k rows in a task, it measures all its rows.

    A row is no neighbour of a query of its own id, nor one of another length.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part. Returns query_id, rank (from 1), ``id_col`` and score, the
    distance; ties go to the smaller id, repeated rows count each. Queries are
    read in blocks, each compared with all vectors in one pass and finished before the next is read.
    """
    spark = vectors.sparkSession
    picked = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    sample = _sample(picked)

    def search(block: pa.Table) -> tuple[DataFrame, Broadcast]:
        asked = {}
        for n, (at, x) in matrices(block.column("vector").combine_chunks()).items():
            at, x = at[x.any(1)], x[x.any(1)]
            ids = block.column("id").to_numpy()[at]
            # Widths are rounded up to quarter powers of two: queries of one width share their tables.
            cells = 2 ** (np.ceil(4 * np.log2(width * reach(ids, x, *sample.get(n, (ids[:0], x[:0])), k))) / 4)
            for cell in np.unique(cells).tolist():
                own = cells == cell
                asked.setdefault(n, []).append((cell, ids[own], x[own], Tables(n, tables, projections, cell).probes(x[own], probes)))
        sent = spark.sparkContext.broadcast(asked)

        def run(batches):
            for batch in batches:
                own = batch.column(0).to_numpy(zero_copy_only=False)
                for n, (at, x) in matrices(batch.column(1)).items():
                    some = x.any(1)
                    for cell, *queries_ in sent.value.get(n, []) if some.any() else []:
                        yield from _search(own[at[some]], x[some], Tables(n, tables, projections, cell), *queries_, k)

        return picked.mapInArrow(run, "query_id bigint, id bigint, score double"), sent

    nearest = search_in_blocks(query_rows(queries, id_col, vector_col), search, [F.col("score"), F.col("id")], k, "double")
    return nearest.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _search(ids: np.ndarray, x: np.ndarray, hashes: Tables, query_ids: np.ndarray, queries: np.ndarray, visits: np.ndarray, k: int):
    """The k nearest of these rows to each query, among those in the visited cells."""
    cells = np.floor(hashes.places(x)).astype(np.int64) @ hashes.weights
    orders = np.argsort(cells, axis=1, kind="stable")
    cells = np.take_along_axis(cells, orders, axis=1)
    for query_id, query, tables in zip(query_ids, queries, visits):
        near = np.zeros(len(x), bool)
        for order, held, visit in zip(orders, cells, tables):
            for a, b in zip(np.searchsorted(held, visit).tolist(), np.searchsorted(held, visit, "right").tolist()):
                if a < b:
                    near[order[a:b]] = True
        near &= ids != query_id
        found = np.flatnonzero(near)
        if len(found) < k:
            found = np.flatnonzero(ids != query_id)
        distance = np.sqrt(((x[found] - query) ** 2).sum(1))
        top = np.lexsort((ids[found], distance))[:k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(top), query_id)), pa.array(ids[found][top]), pa.array(distance[top])], ["query_id", "id", "score"])
