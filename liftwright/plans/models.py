"""Model jobs: fit the two-model learner on the train split, score, evaluate and save."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.operators import metrics
from liftwright.operators import models as mo
from liftwright.operators.ranking import POSITION, running_totals
from liftwright.operators.store import split_filter
from liftwright.plans.features import read_feature_store, write_new_feature_store
from liftwright.session import new_run_dir
from liftwright.sources import write_csv_report


def fit_from_store(spark: SparkSession, data_dir: str):
    """The train and test splits of a freshly written store, and both arm models fitted on train."""
    store = read_feature_store(spark, write_new_feature_store(spark, data_dir))
    train, test = split_filter(store, "train"), split_filter(store, "test")
    return train, test, mo.fit_two_models(train)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's encoded feature vector for every train row."""
    train, _, models = fit_from_store(spark, data_dir)
    return mo.design_matrix(models, train)


def two_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the treated (1) and control (0) response models."""
    _, _, models = fit_from_store(spark, data_dir)
    return mo.coefficients(models, spark)


def predict_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arms' purchase probabilities and their difference for every train row."""
    train, _, models = fit_from_store(spark, data_dir)
    return mo.score(models, train)


def uplift_submission(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Scores for every test client.

    Both models go to ``output/models`` and the scores as CSV to
    ``output/submission``, replacing what is there; without ``output`` a new run folder is used.
    """
    _, test, models = fit_from_store(spark, data_dir)
    run = output or new_run_dir(spark, "uplift-submission")
    mo.save_models(models, f"{run}/models")
    scores = mo.score(models, test).select("client_id", F.col("uplift").alias("uplift_score")).checkpoint(eager=True)
    write_csv_report(scores, f"{run}/submission", single_file=False)
    return scores


def _outcomes(models, rows: DataFrame) -> DataFrame:
    """client_id, outcome y, arm t and uplift score of labelled rows."""
    return mo.score(models, rows, keep=("client_id", "treatment_flg", "target")).select(
        "client_id", F.col("target").alias("y"), F.col("treatment_flg").alias("t"), F.col("uplift").alias("score")).checkpoint()


def uplift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed uplift of each tenth of the training clients, ranked by the fitted learner's score."""
    train, _, models = fit_from_store(spark, data_dir)
    return metrics.uplift_by_tenth(_outcomes(models, train))


def _two_models(fitted: DataFrame, held_out: DataFrame) -> DataFrame:
    return _outcomes(mo.fit_two_models(fitted), held_out)


def _class_transformation(fitted: DataFrame, held_out: DataFrame) -> DataFrame:
    model = mo.fit_class_transformation(fitted)
    return model.model.transform(held_out).select(
        "client_id", F.col("target").alias("y"), F.col("treatment_flg").alias("t"), (2 * F.col(model.probability_col) - 1).alias("score")).checkpoint()


LEARNERS = {"two_model": _two_models, "class_transformation": _class_transformation}


def _cross_validate(spark: SparkSession, data_dir: str, learners: Sequence[str], folds: int) -> list[tuple[str, int, int, float, float]]:
    """learner, fold, clients, uplift@30% and area under the Qini curve, each on clients the learner was not fitted on.

    Clients are dealt to the folds in turn, in order of their ids.
    """
    train = split_filter(read_feature_store(spark, write_new_feature_store(spark, data_dir)), "train")
    dealt = running_totals(train, [F.col("client_id")]).withColumn("_fold", (F.col(POSITION) - 1) % folds + 1).drop(POSITION).checkpoint()
    rows = []
    for fold in range(1, folds + 1):
        fitted, held_out = (dealt.where(c).drop("_fold") for c in (F.col("_fold") != fold, F.col("_fold") == fold))
        for learner in learners:
            rows.append((learner, fold, *metrics.ranking_quality(LEARNERS[learner](fitted, held_out), 0.3).first()))
    return rows


def uplift_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """uplift@30% and area under the Qini curve on clients the learner was not fitted on, fold by fold."""
    rows = [r[1:] for r in _cross_validate(spark, data_dir, ["two_model"], folds)]
    return spark.createDataFrame(rows, "fold int, clients bigint, uplift_at_30 double, auuc double")


def uplift_learner_comparison(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Mean and deviation over the folds of both ranking metrics, for each learner, to decide which one to use."""
    rows = spark.createDataFrame(_cross_validate(spark, data_dir, list(LEARNERS), folds),
                                 "learner string, fold int, clients bigint, uplift_at_30 double, auuc double")
    spread = [f(c).alias(c + end) for c in ("uplift_at_30", "auuc") for f, end in ((F.avg, ""), (F.stddev_samp, "_std"))]
    return rows.groupBy("learner").agg(F.sum("clients").alias("clients"), *spread)


def campaign_target_list(spark: SparkSession, data_dir: str, share: float = 0.3, output: str | None = None) -> DataFrame:
    """The ``share`` of the test clients with the highest predicted uplift, best first, ties by client id.

    At least one client is chosen, if there are any. The list is written as CSV to ``output/target_list`` beside the models and all
    scores, replacing what is there; without ``output`` a new run folder is used.
    """
    run = output or new_run_dir(spark, "target-list")
    scores = uplift_submission(spark, data_dir, run)
    chosen = max(1, int(scores.count() * share))
    ranked = running_totals(scores, [F.desc("uplift_score"), F.asc("client_id")], position_col="position").where(F.col("position") <= chosen)
    targets = ranked.select("position", "client_id", "uplift_score").orderBy("position")
    write_csv_report(targets, f"{run}/target_list", single_file=False)
    return targets


def uplift_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """uplift@30% and the area under the Qini curve of the learner's scores on its training rows."""
    train, _, models = fit_from_store(spark, data_dir)
    return metrics.ranking_quality(_outcomes(models, train), 0.3).select(F.col("uplift_at_k").alias("uplift_at_30"), "auuc")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both fitted models, load them in a new session and score the test split with them.

    Raises if any score from the loaded models differs from the score the same
    models gave before saving.
    """
    store_path = write_new_feature_store(spark, data_dir)
    store = read_feature_store(spark, store_path)
    train, test = split_filter(store, "train"), split_filter(store, "test")
    models = mo.fit_two_models(train)
    run = new_run_dir(spark, "model-roundtrip")
    before = mo.score(models, test).select("client_id", F.col("uplift").alias("before")).checkpoint(eager=True)
    mo.save_models(models, f"{run}/models")

    fresh = spark.newSession()
    loaded = mo.load_models(f"{run}/models", fresh)
    fresh_test = split_filter(read_feature_store(fresh, store_path), "test")
    after = mo.score(loaded, fresh_test).select("client_id", F.col("uplift").alias("uplift_score"))
    after.write.mode("overwrite").parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    write_csv_report(scores, f"{run}/scores_csv", single_file=False)
    mismatched = (scores.join(before, on="client_id", how="full")
                  .where(~F.col("uplift_score").eqNullSafe(F.col("before"))).limit(1).count())
    if mismatched:
        raise RuntimeError("scores from the loaded models differ from those before saving")
    return scores
