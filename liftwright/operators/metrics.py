"""Uplift ranking metrics: uplift@k, the Qini curve and the area under it.

The input is any scored DataFrame with an outcome ``y`` (0/1), an arm ``t``
(1 treated, 0 control), a ``score`` and a unique id. Rows are ranked by score
descending, missing scores last, ties by id ascending. Running treated and
control totals over that order come from
:func:`liftwright.operators.ranking.running_totals`, which never puts the
whole population in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwright.operators.ranking import POSITION, ROWS_PER_BUCKET, running_totals

RUNNING = {
    "n_t": lambda t, y: F.when(t == 1, 1).otherwise(0),
    "n_c": lambda t, y: F.when(t == 0, 1).otherwise(0),
    "y_t": lambda t, y: F.when(t == 1, y).otherwise(0),
    "y_c": lambda t, y: F.when(t == 0, y).otherwise(0),
}


def ranking_order(score_col: str = "score", id_col: str = "client_id") -> list[Column]:
    """Score descending with missing scores last, then id ascending: a total order."""
    return [F.col(score_col).desc_nulls_last(), F.col(id_col).asc()]


def ranked_totals(scored: DataFrame, y_col: str = "y", t_col: str = "t", score_col: str = "score",
                  id_col: str = "client_id", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each row with its position and the running treated/control counts and outcome sums."""
    t = F.col(t_col)
    y = F.coalesce(F.col(y_col), F.lit(0)).cast("long")
    slim = scored.select(id_col, score_col, F.col(t_col), F.col(y_col))
    return running_totals(slim, ranking_order(score_col, id_col),
                          sums={k: f(t, y).cast("long") for k, f in RUNNING.items()},
                          rows_per_bucket=rows_per_bucket)


def _qini(c_nt="n_t", c_nc="n_c", c_yt="y_t", c_yc="y_c") -> Column:
    nt, nc, yt, yc = (F.col(c).cast("double") for c in (c_nt, c_nc, c_yt, c_yc))
    return F.when(nc > 0, yt - yc * nt / nc).otherwise(F.lit(0.0))


def _area(n: int) -> Column:
    """Area under the Qini curve of ``n`` ranked rows, as an aggregate over their running totals.

    The points are evenly spaced, so the trapezoids add up to ``(sum(q) - (q_1 + q_N) / 2) / N``.
    """
    q, pos = _qini(), F.col(POSITION)
    area = (F.sum(q) - (F.max(F.when(pos == 1, q)) + F.max(F.when(pos == n, q))) / 2) / F.lit(float(max(n, 1)))
    return F.when(F.lit(n) > 1, area).otherwise(F.lit(0.0))


def _uplift() -> Column:
    """Treated mean minus control mean over all rows up to this one; an arm without rows counts as 0."""
    means = [F.coalesce(F.try_divide(F.col(y).cast("double"), F.col(n).cast("double")), F.lit(0.0)) for y, n in (("y_t", "n_t"), ("y_c", "n_c"))]
    return means[0] - means[1]


def qini_curve(scored: DataFrame, y_col: str = "y", t_col: str = "t", score_col: str = "score",
               id_col: str = "client_id", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``position, id, population_share, qini``: one point per row, no (0, 0) point.

    ``qini = Yt - Yc * Nt / Nc`` over the first ``position`` rows, 0 while no
    control row has been seen.
    """
    n = scored.count()
    ranked = ranked_totals(scored, y_col, t_col, score_col, id_col, rows_per_bucket)
    return ranked.select(F.col(POSITION).alias("position"), F.col(id_col),
                         (F.col(POSITION) / F.lit(float(max(n, 1)))).alias("population_share"),
                         _qini().alias("qini"))


def auuc(scored: DataFrame, y_col: str = "y", t_col: str = "t", score_col: str = "score",
         id_col: str = "client_id", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Trapezoid area under the Qini curve from ``1/N`` to 1, unnormalised; 0 for one row."""
    ranked = ranked_totals(scored, y_col, t_col, score_col, id_col, rows_per_bucket)
    return ranked.agg(_area(scored.count()).alias("auuc"))


def top_count(n_rows: int, k: float) -> int:
    """``max(1, floor(N * k))`` in double arithmetic, as the metric defines it."""
    return max(1, int(n_rows * float(k)))


def uplift_at_ks(scored: DataFrame, ks: Sequence[float], y_col: str = "y", t_col: str = "t",
                 score_col: str = "score", id_col: str = "client_id",
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``k, n, uplift_at_k`` for several cut-offs in one ranking pass.

    Treated mean minus control mean over the first ``n`` rows, an arm absent
    from the slice counting as 0. The running totals at row ``n`` hold both
    means, so each cut-off reads one row instead of re-aggregating.
    """
    n_rows = scored.count()
    cuts = [(float(k), top_count(n_rows, k)) for k in ks]
    spark = scored.sparkSession
    ranked = ranked_totals(scored, y_col, t_col, score_col, id_col, rows_per_bucket)
    wanted = spark.createDataFrame(cuts, "k double, n bigint")
    at = ranked.join(F.broadcast(wanted), ranked[POSITION] == wanted["n"], "inner")
    return at.select("k", "n", _uplift().alias("uplift_at_k")).orderBy("k")


def uplift_at_k(scored: DataFrame, k: float = 0.3, **kwargs) -> DataFrame:
    """One row ``k, n, uplift_at_k`` for the top ``k`` share of the ranking."""
    return uplift_at_ks(scored, [k], **kwargs)


def ranking_quality(scored: DataFrame, k: float = 0.3, **kwargs) -> DataFrame:
    """One row ``clients, uplift_at_k, auuc``: both metrics from one ranking; without rows the uplift is null."""
    n = scored.count()
    at_cut = F.max(F.when(F.col(POSITION) == top_count(n, k), _uplift()))
    return ranked_totals(scored, **kwargs).agg(F.count(F.lit(1)).alias("clients"), at_cut.alias("uplift_at_k"), _area(n).alias("auuc"))


def uplift_by_tenth(scored: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Size, arms, conversion per arm and their difference for each tenth of the ranking, best scores first.

    Tenths differ by at most one row; with fewer than ten rows some are absent.
    """
    n = scored.count()
    ranked = running_totals(scored.select(id_col, "score", "t", "y"), ranking_order("score", id_col))
    tenth = F.floor((F.col(POSITION) * 10 + n - 1) / F.lit(max(n, 1))).cast("int")
    t, y = F.col("t"), F.col("y")
    rates = ranked.groupBy(tenth.alias("decile")).agg(
        F.count(F.lit(1)).alias("clients"), F.count(F.when(t == 1, 1)).alias("treated_count"), F.count(F.when(t == 0, 1)).alias("control_count"),
        F.avg(F.when(t == 1, y)).alias("treated_rate"), F.avg(F.when(t == 0, y)).alias("control_rate"))
    return rates.withColumn("uplift", F.col("treated_rate") - F.col("control_rate"))
