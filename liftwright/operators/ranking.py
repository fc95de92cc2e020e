"""Global order, running totals and exact quantiles without a single-task window.

A ``Window`` with no partition moves every row to one task. Instead the rows
are range-partitioned on the sort key (Spark samples the boundaries), each
range becomes a bucket, the buckets are totalled, the small table of bucket
totals is prefix-summed, and a window *inside each bucket* adds the offsets.
The sort key always ends in a unique id, so heavily tied scores still spread
over many buckets and the order is deterministic.

The range-partitioned rows are checkpointed to the shared checkpoint folder:
that fixes bucket membership (a recomputed range exchange may sample other
boundaries) and cuts the lineage, so a lost executor costs only a re-read.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwright.session import ensure_checkpoint_dir

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000
# Above this many values over all columns, exact quantiles use the distributed ranking.
EXACT_PERCENTILE_IN_MEMORY_LIMIT = 1_000_000
# Size of the sketches that narrow down exact quantiles, and the share of all values by which their ranks may be off.
SKETCH_SIZE, SKETCH_ERROR = 2_000, 0.005
# The bucket-offset table is broadcast only below this many rows.
BROADCAST_OFFSET_ROWS = 1_000_000

BUCKET = "_bucket"
POSITION = "_position"


def _bucket_count(n_rows: int, rows_per_bucket: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n_rows / max(1, rows_per_bucket))))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    group: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    position_col: str = POSITION,
) -> DataFrame:
    """Add a 1-based position and running sums over a total order.

    ``order`` must be a total order (end it with a unique id). ``sums`` maps an
    output name to a numeric column; each output is the sum over all rows up
    to and including this one (a ``ROWS`` frame). With ``group``, positions and
    sums restart in each group; the number of groups should be small.
    """
    sums = dict(sums or {})
    group = list(group)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)

    value_cols = {f"_v_{name}": col for name, col in sums.items()}
    base = df.select("*", *[c.alias(n) for n, c in value_cols.items()]) if value_cols else df

    n_rows = base.count()
    buckets = _bucket_count(n_rows, rows_per_bucket)
    ranged = (base.repartitionByRange(buckets, *[F.col(g) for g in group], *order)
              .withColumn(BUCKET, F.spark_partition_id())
              .checkpoint(eager=True))

    totals = ranged.groupBy(BUCKET, *group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(n).alias(f"_t{n}") for n in value_cols])
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET, *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{n}").over(before), F.lit(0)).alias(f"_off{n}") for n in value_cols],
    )
    if totals.count() <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, on=[BUCKET, *group], how="inner")

    w_order = Window.partitionBy(BUCKET, *group).orderBy(*order)
    w_frame = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        (F.col("_off_n") + F.row_number().over(w_order)).cast("bigint").alias(position_col),
        *[(F.col(f"_off{n}") + F.sum(n).over(w_frame)).alias(name)
          for name, n in zip(sums, value_cols)],
    )
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int) -> dict[str, list[float | None]]:
    """Approximate linearly interpolated quantiles of each column, from bounded summaries.

    ``percentile_approx`` returns one of the values, so it is asked for the two
    values around each position, which are interpolated. Nulls and NaN are ignored.
    """
    clean = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    n = df.agg(*[F.count(v).alias(c) for c, v in clean.items()]).first().asDict()
    spots = {c: [q * (n[c] - 1) for q in probabilities] for c in columns if n[c]}
    around = {c: [(rank + 0.5) / n[c] for h in hs for rank in (math.floor(h), math.ceil(h))] for c, hs in spots.items()}
    found = df.agg(F.lit(0), *[F.percentile_approx(clean[c], share, accuracy).alias(c) for c, share in around.items()]).first()
    return {c: [_interpolate(found[c][2 * i], found[c][2 * i + 1], h - math.floor(h)) for i, h in enumerate(spots[c])]
            if n[c] else [None] * len(probabilities) for c in columns}


def _interpolate(lo_val: float, hi_val: float, frac: float) -> float:
    return lo_val if lo_val == hi_val or not frac else (1 - frac) * lo_val + frac * hi_val  # rounded as Spark's percentile does


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    tie_break: Sequence[str] = (),
    in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles (position ``q * (n - 1)``) of each column.

    Nulls and NaN are ignored. Small inputs use Spark's exact ``percentile``
    aggregate in one pass; above ``in_memory_limit`` values over all columns the
    value buffers would not fit one task, and :func:`order_statistics` finds the two values
    around each position by counting. Both ways give the same result. ``tie_break`` has no
    effect: equal values are interchangeable.
    """
    columns = list(columns)
    probabilities = [float(p) for p in probabilities]
    clean = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    counts = df.agg(*[F.count(clean[c]).alias(c) for c in columns]).first().asDict()
    if sum(counts.values()) <= in_memory_limit:
        row = df.agg(*[F.percentile(clean[c], probabilities).alias(c) for c in columns]).first()
        return {c: (list(row[c]) if counts[c] else [None] * len(probabilities)) for c in columns}
    spots = {c: [p * (counts[c] - 1) for p in probabilities] for c in columns if counts[c]}
    values = order_statistics(df.select(*[clean[c].alias(c) for c in columns]),
                              {(c, end) for c, hs in spots.items() for h in hs for end in (math.floor(h), math.ceil(h))}, counts=counts)
    return {c: [_interpolate(values[c, math.floor(h)], values[c, math.ceil(h)], h - math.floor(h)) for h in spots[c]] if c in spots
            else [None] * len(probabilities) for c in columns}


def _sketched_stretches(df: DataFrame, wanted: set[tuple[str, int]], n: Mapping[str, int]) -> dict[tuple[str, float | None, float | None], list[tuple[int, int]]]:
    """(column, lowest value, highest value) of short stretches that hold the wanted positions, each with its positions overall and inside.

    A sketch of each column proposes them, and they are counted; where a position lies outside, its stretch is the whole column, with None for both values.
    """
    runs: list[tuple[str, list[int]]] = []
    for c, at in sorted(wanted):
        if runs and runs[-1][0] == c and at == runs[-1][1][-1] + 1:
            runs[-1][1].append(at)
        else:
            runs.append((c, [at]))
    columns = list(dict.fromkeys(c for c, _ in runs))
    around = {c: [min(max((at + 0.5) / n[c] + off, 0.0), 1.0) for of, spots in runs if of == c
                  for at, off in ((spots[0], -SKETCH_ERROR), (spots[-1], SKETCH_ERROR))] for c in columns}
    sketches = {c: F.kll_sketch_agg_double(c, SKETCH_SIZE) for c in columns}
    ends = df.agg(*[F.kll_sketch_get_quantile_double(sketches[c], F.array(*map(F.lit, shares))).alias(c) for c, shares in around.items()]).first()
    values = {c: iter(ends[c]) for c in columns}
    proposed = [(c, next(values[c]), next(values[c])) for c, _ in runs]
    counts = df.agg(*[F.count_if(test) for c, low, high in proposed for test in (F.col(c) < low, F.col(c).between(low, high))]).first()
    stretches: dict[tuple[str, float | None, float | None], list[tuple[int, int]]] = {}
    for i, (stretch, (c, spots)) in enumerate(zip(proposed, runs)):
        before, inside = counts[2 * i], counts[2 * i + 1]
        held = before <= spots[0] and spots[-1] < before + inside
        stretches.setdefault(stretch if held else (c, None, None), []).extend((at, at - before if held else at) for at in spots)
    return stretches


def order_statistics(df: DataFrame, wanted: set[tuple[str, int]], ranges: int = 1024,
                     counts: Mapping[str, int] | None = None) -> dict[tuple[str, int], float]:
    """The value at each wanted (column, position from 0) of the column's values in ascending order, without sorting them.

    Sketches of the columns leave a short stretch of values around each position. Each pass cuts the stretch that holds a wanted position into ``ranges`` equal
    ranges and counts the values in each; the next pass looks at that range alone, from its smallest to its
    largest value, until these are equal. So a pass sends at most ``ranges`` counts for each stretch from a task, whatever the
    number of values, and few passes are needed. Columns are doubles without NaN; nulls are skipped. ``counts`` may give the number of values of each.
    """
    found: dict[tuple[str, int], float] = {}
    if not wanted:
        return found
    counts = counts or df.agg(*[F.count(c).alias(c) for c in {c for c, _ in wanted}]).first().asDict()
    stretches = _sketched_stretches(df, wanted, counts)
    for c, low, high in [s for s in stretches if s[1] is not None and s[1] == s[2]]:
        found |= {(c, i): low for i, _ in stretches.pop((c, low, high))}
    while stretches:
        keys = list(stretches)
        rows = []
        for k, (c, low, high) in enumerate(keys):
            v = F.col(c)
            if low is None:  # first the extremes
                rows.append(F.when(v.isNotNull(), F.struct(F.lit(k).alias("k"), F.lit(0).alias("range"), v.alias("v"))))
                continue
            half = lambda x: x / 2  # so that the width of any stretch can be held
            place = F.floor(F.nanvl((half(v) - half(low)) / (half(F.lit(high)) - half(low)), F.lit(1.0 / ranges)) * ranges)
            place = F.when(v <= low, 0).when(v >= high, ranges - 1).otherwise(F.least(place, F.lit(ranges - 1)).cast("int"))
            rows.append(F.when(v.between(low, high), F.struct(F.lit(k).alias("k"), place.alias("range"), v.alias("v"))))
        held = df.select(F.inline(F.array_compact(F.array(*rows))))
        totals = held.groupBy("k", "range").agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        following: dict[tuple[str, float, float], list[tuple[int, int]]] = {}
        for k, key in enumerate(keys):
            before = 0
            for r in sorted((r for r in totals if r["k"] == k), key=lambda r: r["range"]):
                inside = [(i, at - before) for i, at in stretches[key] if before <= at < before + r["n"]]
                if inside and r["low"] == r["high"]:
                    found |= {(key[0], i): r["low"] for i, _ in inside}
                elif inside:
                    following[key[0], r["low"], r["high"]] = inside
                before += r["n"]
        stretches = following
    return found


def _value_totals(long: DataFrame, group: Sequence[str], rows_per_bucket: int) -> DataFrame:
    """Each distinct ``_value`` of a group with its ``_copies`` and ``_upto``, how many values are at most it."""
    counted = long.groupBy(*group, "_value").agg(F.count(F.lit(1)).alias("_copies"))
    return running_totals(counted, [F.col("_value").asc()], sums={"_upto": F.col("_copies")}, group=group,
                          rows_per_bucket=rows_per_bucket)


def grouped_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    tie_break: Sequence[str] = (),
    in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col`` per group, as a DataFrame.

    One row per group with a non-null value, one column per probability
    (named by ``names``). Nulls and NaN are skipped. When the largest group has
    at most ``in_memory_limit`` values Spark's ``percentile`` runs per group;
    otherwise equal values are counted, the counts are summed in order and the
    two order statistics around each position are joined back. Nothing is
    collected to the driver. ``tie_break`` has no effect.
    """
    group = list(group)
    probabilities = [float(p) for p in probabilities]
    names = list(names or [f"q{i}" for i in range(len(probabilities))])
    v = F.col(value_col).cast("double")
    clean = df.select(*group, F.when(~F.isnan(v), v).alias("_value")).where(F.col("_value").isNotNull())
    sizes = clean.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    if largest <= in_memory_limit:
        q = F.percentile("_value", probabilities)
        out = clean.groupBy(*group).agg(q.alias("_q"))
        return out.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    ranked = _value_totals(clean, group, rows_per_bucket).drop(POSITION)
    targets = sizes.select(*group, "_n", F.posexplode(F.array(*[F.lit(p) for p in probabilities])).alias("_i", "_p"))
    h = F.col("_p") * (F.col("_n") - 1)
    targets = targets.select(*group, "_i", (h - F.floor(h)).alias("_frac"),
                             (F.floor(h) + 1).cast("bigint").alias("_lo"), (F.ceil(h) + 1).cast("bigint").alias("_hi"))
    ends = targets.select(*group, "_i", "_frac", F.explode(F.array(
        F.struct(F.lit(0).alias("_end"), F.col("_lo").alias(POSITION)),
        F.struct(F.lit(1).alias("_end"), F.col("_hi").alias(POSITION)))).alias("_e")).select(
        *group, "_i", "_frac", "_e._end", f"_e.{POSITION}")
    spot = F.col(POSITION)
    picked = ranked.join(ends, on=group).where((spot <= F.col("_upto")) & (spot > F.col("_upto") - F.col("_copies")))
    per_prob = picked.groupBy(*group, "_i").agg(
        F.first("_frac").alias("_frac"),
        F.max(F.when(F.col("_end") == 0, F.col("_value"))).alias("_a"),
        F.max(F.when(F.col("_end") == 1, F.col("_value"))).alias("_b"))
    per_prob = per_prob.select(*group, "_i", (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac")).alias("_q"))
    return per_prob.groupBy(*group).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n)
                                          for i, n in enumerate(names)])
