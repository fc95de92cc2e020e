"""Batch documents by length so that little padding is needed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.operators.ranking import running_totals

# Lengths up to this are told apart exactly; longer ones are rounded up to this many steps for each doubling.
EXACT_LENGTHS = 4096


def _rounded(length):
    """The length, rounded up so that any corpus has at most `EXACT_LENGTHS` values for each doubling of its longest text."""
    step = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)))
    step = F.greatest(step, F.lit(1.0))
    return (F.ceil(length / step) * step).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that minimise the padding to each range's bound.

    ``lengths`` ascend; ``counts`` says how many texts have each. Dynamic
    programming over the histogram: best[j] for k ranges is the least over i of
    the best for k - 1 ranges ending at i plus the padding of lengths i..j to
    lengths[j]. Written as lines in lengths[j], the least over i is read off
    their lower hull, so a layer takes one pass.
    """
    n = len(lengths)
    seen = np.concatenate([[0], np.cumsum(counts)]).tolist()
    best = [int(x) * c for x, c in zip(lengths, seen[1:])]  # padded size of everything up to j in one range
    cuts = [[0] * n]
    for _ in range(min(buckets, n) - 1):
        hull: list[tuple[int, int, int]] = []  # (slope, value at 0, i), slopes falling
        nxt, cut, at = [], [], 0
        for j in range(n):
            slope, value = -seen[j], best[j - 1] if j else 0
            while len(hull) > 1 and (value - hull[-2][1]) * (hull[-2][0] - hull[-1][0]) <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - slope):
                hull.pop()
            hull.append((slope, value, j))
            at = min(at, len(hull) - 1)
            x = int(lengths[j])
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            nxt.append(hull[at][0] * x + hull[at][1] + x * seen[j + 1])
            cut.append(hull[at][2])
        best = nxt
        cuts.append(cut)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if j < 0:
            break
        bounds.append(int(lengths[j]))
        j = cut[j] - 1
    return bounds[::-1]


def pack(sizes: DataFrame, budget: int, buckets: int = 16, id_col: str = "doc_id", size_col: str = "n_tokens") -> DataFrame:
    """Assign every document to a length bucket and a batch of at most ``budget`` padded tokens.

    Bucket bounds minimise padding over the lengths of all rows. Inside a
    bucket every text is padded to the bound, so a batch takes budget // bound
    texts, in order of length, then id; a text longer than the budget is a batch of its own, whole.
    Returns ``id_col``, ``size_col`` (null counts as 0), bucket (from 0, shortest first), padded (the
    bucket's bound), batch (from 0 in each bucket) and slot (from 0 in each batch).
    Repeated ids keep all their rows. No rows give no rows.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    rows = sizes.select(F.col(id_col), size.alias(size_col))
    histogram = rows.groupBy(_rounded(F.col(size_col)).alias("length")).count().orderBy("length").toArrow()
    if not len(histogram):
        bounds = [0]
    else:
        bounds = bucket_bounds(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = sum((F.col(size_col) > b).cast("int") for b in bounds[:-1]) if len(bounds) > 1 else F.lit(0)
    padded = F.element_at(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col("bucket") + 1)
    rows = rows.withColumn("bucket", bucket).withColumn("padded", padded)
    ranked = running_totals(rows, [F.col("bucket"), F.col(size_col), F.col(id_col)], group=["bucket"], position_col="_at")
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("padded", F.lit(1))), F.lit(1)).cast("long")
    place = F.col("_at") - 1
    return ranked.select(id_col, size_col, "bucket", "padded", F.floor(place / room).cast("long").alias("batch"),
                         (place % room).cast("long").alias("slot"))
