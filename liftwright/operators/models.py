"""The two-model uplift learner on MLlib.

Each arm gets its own preprocessing and logistic regression, fitted on that
arm's rows only:

* numeric columns: nulls filled with the arm's exact median (Spark's
  ``Imputer`` uses an approximate, non-interpolated median);
* text columns: nulls filled with the arm's most frequent value, then one
  indicator per value seen in the arm (alphabetical); an unseen value gives
  all zeros;
* a ``VectorAssembler`` (numeric block first, no scaling), then a logistic
  response model minimising ``sum(logloss) + 0.5 * ||w||^2`` with an
  unpenalised intercept.

The features are unscaled and strongly collinear (spend totals and windowed
spend, counts and their logs), which makes first-order solvers crawl: MLlib's
L-BFGS needs about a thousand passes to get within 1e-6 of the optimum. The
fit therefore runs Newton's method as a Spark job: each pass, every partition
sums its gradient and Hessian contributions with NumPy inside
``mapInPandas``, Spark adds the partial sums, and the driver solves the small
``(p+1) x (p+1)`` system. A dozen passes reach the optimum to machine
precision, and only those bounded sums ever reach the driver.

The fills and the fitted response model are written as ``SQLTransformer``
stages with the learned values as literals, so the whole per-arm
``PipelineModel`` is JVM-side and saves and loads natively. Scoring applies
both arm models to the same rows; their output columns carry the arm in their
names, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from liftwright.operators.ranking import EXACT_PERCENTILE_IN_MEMORY_LIMIT, exact_quantiles

EXCLUDED = ("client_id", "treatment_flg", "target", "dataset_split")
ARMS = (1, 0)
MAX_ITER = 100
# Newton stops when the squared Newton decrement falls below this share of the objective.
TOLERANCE = 1e-14


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def _quoted(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def exact_medians(df: DataFrame, columns: Sequence[str], tie_break: Sequence[str] = ("client_id",),
                  in_memory_limit: int = EXACT_PERCENTILE_IN_MEMORY_LIMIT) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values), nulls skipped."""
    tie = [t for t in tie_break if t in df.columns]
    qs = exact_quantiles(df, columns, [0.5], tie_break=tie, in_memory_limit=in_memory_limit)
    return {c: qs[c][0] for c in columns}


def mode_value(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value, ties to the smallest; counted per value, never collected whole."""
    top = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col(column).asc()).first())
    return None if top is None else top[column]


# Text categories are indexed with this prefix: MLlib names indicator slots after the
# values and rejects an empty name, and a common prefix keeps the byte order.
CATEGORY_PREFIX = "="


def fill_stage(values: dict[str, object], suffix: str, text: Sequence[str] = ()) -> SQLTransformer:
    """A saveable stage adding ``<col><suffix> = coalesce(col, value)`` for each column.

    Text columns listed in ``text`` are also given :data:`CATEGORY_PREFIX`.
    """
    parts = []
    for c, v in values.items():
        filled = f"coalesce({_quoted(c)}, {_sql_literal(v)})"
        if c in text:
            filled = f"concat({_sql_literal(CATEGORY_PREFIX)}, {filled})"
        parts.append(f"{filled} AS {_quoted(c + suffix)}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


class ExactMedianImputer:
    """Learns exact medians and returns a saveable fill stage that replaces the columns' nulls."""

    def __init__(self, columns: Sequence[str], tie_break: Sequence[str] = ("client_id",)):
        self.columns = list(columns)
        self.tie_break = list(tie_break)

    def fit(self, df: DataFrame) -> SQLTransformer:
        medians = exact_medians(df, self.columns, self.tie_break)
        keep = [_quoted(c) for c in df.columns if c not in self.columns]
        filled = [f"coalesce(CAST({_quoted(c)} AS DOUBLE), CAST({_sql_literal(m)} AS DOUBLE)) AS {_quoted(c)}"
                  for c, m in medians.items()]
        return SQLTransformer(statement="SELECT " + ", ".join(keep + filled) + " FROM __THIS__")


def feature_columns(df: DataFrame, exclude: Sequence[str] = EXCLUDED) -> tuple[list[str], list[str]]:
    """Numeric and text feature columns, in table order, leaving out ids, arm, target and split."""
    ex = set(exclude)
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in ex]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in ex]
    return numeric, text


class NewtonTerms:
    """Objective, gradient and Hessian of the log loss, summed over rows.

    The coefficients are an intercept, one for each entry of the feature array, and
    one for each category of a coded column. No row has two categories, so their
    part of the Hessian is a diagonal: ``dense`` is the block of the other coefficients,
    ``mixed`` has a column and ``codes`` a number for each category. All of it grows with the
    number of categories, not with its square.
    """

    def __init__(self, k: int, n_codes: int, values: np.ndarray | None = None):
        self.k, self.n_codes = k, n_codes
        self.values = np.zeros(1 + k + n_codes + k * k + k * n_codes + n_codes) if values is None else values
        cuts = np.cumsum([1, k + n_codes, k * k, k * n_codes])
        objective, self.gradient, dense, mixed, self.codes = np.split(self.values, cuts)
        self.objective, self.dense, self.mixed = objective, dense.reshape(k, k), mixed.reshape(k, n_codes)

    def add(self, theta: np.ndarray, x: np.ndarray, code: np.ndarray, y: np.ndarray) -> None:
        k, n = self.k, self.n_codes
        x = np.column_stack([np.ones(len(x)), x])
        z = x @ theta[:k] + (theta[k:][code] if n else 0.0)
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        w = p * (1.0 - p)
        self.objective += np.sum(np.logaddexp(0.0, z) - y * z)
        self.gradient[:k] += x.T @ (p - y)
        self.dense += (x * w[:, None]).T @ x
        if n:
            self.gradient[k:] += np.bincount(code, p - y, n)
            self.codes += np.bincount(code, w, n)
            self.mixed += [np.bincount(code, w * column, n) for column in x.T]

    def step(self, gradient: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """Solve (Hessian + penalty) step = gradient: first for the dense coefficients, with the categories eliminated."""
        k = self.k
        codes = self.codes + penalty[k:]
        share = self.mixed / codes
        left = self.dense + np.diag(penalty[:k]) - share @ self.mixed.T
        scale = 1.0 / np.sqrt(np.maximum(np.diag(left), 1e-300))
        dense = scale * np.linalg.solve(left * scale[:, None] * scale[None, :], (gradient[:k] - share @ gradient[k:]) * scale)
        return np.concatenate([dense, (gradient[k:] - self.mixed.T @ dense) / codes])


def _sum_terms(rows: DataFrame, theta: np.ndarray, k: int) -> NewtonTerms:
    n_codes = len(theta) - k

    def run(batches):
        part = NewtonTerms(k, n_codes)
        for pdf in batches:
            if len(pdf):
                part.add(theta, np.stack(pdf["x"].to_numpy()).reshape(len(pdf), k - 1), pdf["code"].to_numpy(int), pdf["y"].to_numpy(float))
        at = np.flatnonzero(part.values)
        yield pd.DataFrame({"i": at, "v": part.values[at]})

    total = rows.select("x", "code", "y").mapInPandas(run, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    values = NewtonTerms(k, n_codes).values
    values[total["i"].to_numpy(int)] = total["v"].to_numpy(float)
    return NewtonTerms(k, n_codes, values)


def fit_logistic(rows: DataFrame, x_col: str, y_col: str = "target", max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                 code_col: str | None = None, n_codes: int = 0) -> tuple[float, np.ndarray, int]:
    """Minimise ``sum(log(1 + e^z) - y z) + 0.5 * ||w||^2``, ``z = b + w.x``, by damped Newton.

    ``rows`` holds an array-of-double feature column and a 0/1 label.
    ``code_col`` may hold a category from 0 to ``n_codes - 1``, which adds a coefficient for each
    category after the others, as indicators would; thousands of them are no burden. The
    intercept is not penalised and the features are not scaled. Returns the
    intercept, the coefficients and the number of passes.
    """
    rows = rows.select(F.col(x_col).alias("x"), F.col(y_col).alias("y"), (F.col(code_col) if code_col else F.lit(0)).cast("int").alias("code"))
    first = rows.select(F.size("x").alias("k")).first()
    if first is None:
        raise ValueError("no rows to fit")
    k = int(first["k"]) + 1
    pen = np.ones(k + n_codes)
    pen[0] = 0.0
    theta = np.zeros(k + n_codes)
    terms = _sum_terms(rows, theta, k)
    obj = float(terms.objective[0])
    passes = 1
    for _ in range(max_iter):
        grad = terms.gradient + pen * theta
        step = terms.step(grad, pen)
        decrement = float(grad @ step)
        if decrement <= tol * max(abs(obj), 1.0):
            break
        t = 1.0
        while True:
            cand = theta - t * step
            found = _sum_terms(rows, cand, k)
            passes += 1
            obj2 = float(found.objective[0]) + 0.5 * float(np.sum(pen * cand ** 2))
            if obj2 <= obj - 1e-4 * t * decrement or t < 1e-8:
                break
            t *= 0.5
        if obj2 > obj + 1e-9 * max(abs(obj), 1.0):
            raise RuntimeError("the response model does not converge: no step lowers its objective")
        theta, terms, obj = cand, found, obj2
    else:
        raise RuntimeError(f"the response model has not converged after {max_iter} passes")
    return float(theta[0]), theta[1:], passes


@dataclass
class ArmModel:
    """One arm's fitted preprocessing and response model, with the names it uses."""

    arm: int
    model: PipelineModel
    numeric: list[str]
    text: list[str]
    intercept: float | None = None
    weights: list[float] | None = None

    @property
    def features_col(self) -> str:
        return f"features_arm{self.arm}"

    @property
    def probability_col(self) -> str:
        return f"p_arm{self.arm}"

    def preprocessing(self) -> PipelineModel:
        return PipelineModel(self.model.stages[:-1])

    def labels(self) -> dict[str, list[str]]:
        """The categories of each text column, in indicator order."""
        idx = [s for s in self.model.stages if s.__class__.__name__ == "StringIndexerModel"]
        return {c: [v[len(CATEGORY_PREFIX):] for v in m.labels] for c, m in zip(self.text, idx)}

    def terms(self) -> list[str]:
        names = list(self.numeric)
        for c, labels in self.labels().items():
            names += [f"{c}={v}" for v in labels]
        return names

    def coefficients(self) -> tuple[float, list[float]]:
        """The fitted intercept and coefficients."""
        if self.intercept is None or self.weights is None:
            raise ValueError("coefficients are known for fitted models, not loaded ones")
        return self.intercept, self.weights


def preprocessing_pipeline(arm: int, numeric: Sequence[str], text: Sequence[str], medians: dict,
                           modes: dict) -> Pipeline:
    """The unfitted preprocessing of one arm: fills, indicators and the assembler."""
    sfx = f"__arm{arm}"
    stages = [fill_stage({**medians, **modes}, sfx, text)]
    encoded = []
    for c in text:
        stages.append(StringIndexer(inputCol=c + sfx, outputCol=f"{c}{sfx}_index", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}{sfx}_index", outputCol=f"{c}{sfx}_onehot", dropLast=True))
        encoded.append(f"{c}{sfx}_onehot")
    stages.append(VectorAssembler(inputCols=[c + sfx for c in numeric] + encoded, outputCol=f"features_arm{arm}"))
    return Pipeline(stages=stages)


def scoring_stage(arm: int, numeric: Sequence[str], labels: dict[str, list[str]], intercept: float,
                  coefficients: Sequence[float]) -> SQLTransformer:
    """A saveable stage adding ``p_arm<a>``, the model's probability of ``target = 1``.

    The linear predictor is written out over the filled columns, so scoring is
    one JVM-side projection. A category's coefficient is looked up by its index; an unseen one has the last index and counts 0.
    """
    sfx = f"__arm{arm}"
    terms = [f"{_sql_literal(intercept)}"]
    coefs = list(coefficients)
    i = 0
    for c in numeric:
        terms.append(f"{_sql_literal(coefs[i])} * CAST({_quoted(c + sfx)} AS DOUBLE)")
        i += 1
    for c, labs in labels.items():
        weights = ", ".join(_sql_literal(float(w)) for w in [*coefs[i : i + len(labs)], 0.0])
        terms.append(f"element_at(array({weights}), CAST({_quoted(f'{c}{sfx}_index')} AS INT) + 1)")
        i += len(labs)
    z = " + ".join(terms)
    return SQLTransformer(statement=f"SELECT *, 1.0 / (1.0 + exp(-({z}))) AS {_quoted(f'p_arm{arm}')} "
                                    "FROM __THIS__")


def fit_arm(train: DataFrame, arm: int, numeric: Sequence[str], text: Sequence[str],
            treatment_col: str = "treatment_flg", target_col: str = "target",
            max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> ArmModel:
    """Fit one arm's preprocessing and response model on that arm's rows.

    An arm that is empty or whose target takes one value cannot be fitted and
    raises ``ValueError``.
    """
    rows = train.where(F.col(treatment_col) == arm).checkpoint(eager=True)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(target_col).alias("k")).first()
    if stats["n"] == 0:
        raise ValueError(f"arm {treatment_col}={arm} has no training rows")
    if stats["k"] < 2:
        raise ValueError(f"arm {treatment_col}={arm}: target takes a single value, a response model needs two")
    medians = exact_medians(rows, numeric)
    modes = {c: mode_value(rows, c) for c in text}
    prep = preprocessing_pipeline(arm, numeric, text, medians, modes).fit(rows)
    indexers = [s for s in prep.stages if s.__class__.__name__ == "StringIndexerModel"]
    labels = {c: [v[len(CATEGORY_PREFIX):] for v in m.labels] for c, m in zip(text, indexers)}
    # The text column with the most categories is fitted by its codes, the others by indicators.
    sfx = f"__arm{arm}"
    coded = max(text, key=lambda c: len(labels[c]), default=None)
    dense = [F.array(*[F.col(c + sfx).cast("double") for c in numeric]).cast("array<double>")]
    dense += [vector_to_array(f"{c}{sfx}_onehot") for c in text if c != coded]
    code = F.col(f"{coded}{sfx}_index") if coded else F.lit(0)
    design = prep.transform(rows).select(F.concat(*dense).alias("x"), F.col(target_col).cast("double").alias("y"), code.alias("code")).checkpoint(eager=True)
    intercept, fitted, _ = fit_logistic(design, "x", "y", max_iter, tol, "code", len(labels[coded]) if coded else 0)
    pieces = dict(zip([*numeric, *[c for c in text if c != coded]], np.split(fitted, np.cumsum([1] * len(numeric) + [len(labels[c]) for c in text if c != coded]))))
    pieces[coded] = fitted[len(fitted) - (len(labels[coded]) if coded else 0):]
    coefs = np.concatenate([pieces[c] for c in [*numeric, *text]]) if numeric or text else fitted
    stage = scoring_stage(arm, numeric, labels, intercept, coefs)
    return ArmModel(arm, PipelineModel(list(prep.stages) + [stage]), list(numeric), list(text),
                    intercept, [float(c) for c in coefs])


def fit_two_models(train: DataFrame, exclude: Sequence[str] = EXCLUDED, treatment_col: str = "treatment_flg",
                   target_col: str = "target", max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> dict[int, ArmModel]:
    """One preprocessor and one logistic response model per arm (treated 1, control 0)."""
    numeric, text = feature_columns(train, exclude)
    return {arm: fit_arm(train, arm, numeric, text, treatment_col, target_col, max_iter, tol) for arm in ARMS}


def fit_class_transformation(train: DataFrame, exclude: Sequence[str] = EXCLUDED, treatment_col: str = "treatment_flg",
                             target_col: str = "target", max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> ArmModel:
    """One response model of whether outcome and arm agree, fitted on both arms together.

    With arms of equal size, twice its probability less one is the uplift. Rows that lack an arm or an outcome raise ``ValueError``.
    """
    for column in (treatment_col, target_col):
        if {r[0] for r in train.select(column).distinct().collect()} != {0, 1}:
            raise ValueError(f"{column} must hold both 0 and 1, and nothing else, in the rows to be fitted")
    numeric, text = feature_columns(train, exclude)
    agrees = train.withColumn(target_col, (F.col(target_col) == F.col(treatment_col)).cast("int")).withColumn(treatment_col, F.lit(1))
    return fit_arm(agrees, 1, numeric, text, treatment_col, target_col, max_iter, tol)


def coefficients(models: dict[int, ArmModel], spark=None) -> DataFrame:
    """``arm, term, coefficient``: the intercept, then one row per feature term."""
    rows = []
    for arm, m in models.items():
        b, w = m.coefficients()
        rows.append((arm, "(intercept)", b))
        rows += [(arm, t, float(c)) for t, c in zip(m.terms(), w)]
    session = spark or SparkSession.getActiveSession()
    return session.createDataFrame(rows, "arm int, term string, coefficient double")


def design_matrix(models: dict[int, ArmModel], df: DataFrame, id_col: str = "client_id") -> DataFrame:
    """``client_id, arm, features``: each arm's encoded feature vector for every row."""
    parts = []
    for arm, m in models.items():
        enc = m.preprocessing().transform(df)
        parts.append(enc.select(id_col, F.lit(arm).alias("arm"), vector_to_array(m.features_col).alias("features")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score(models: dict[int, ArmModel], df: DataFrame, keep: Sequence[str] = ("client_id",)) -> DataFrame:
    """``p_treated``, ``p_control`` and ``uplift = p_treated - p_control`` for every row."""
    scored = df
    for arm in ARMS:
        scored = models[arm].model.transform(scored)
    p1 = F.col(models[1].probability_col)
    p0 = F.col(models[0].probability_col)
    return scored.select(*keep, p1.alias("p_treated"), p0.alias("p_control"), (p1 - p0).alias("uplift"))


def save_models(models: dict[int, ArmModel], path: str) -> str:
    """Save each arm's whole pipeline under ``path/arm<a>`` and its column lists under ``path/columns``.

    An earlier save there is replaced.
    """
    lists = [(arm, list(m.numeric), list(m.text)) for arm, m in models.items()]
    SparkSession.getActiveSession().createDataFrame(lists, "arm int, numeric array<string>, text array<string>").coalesce(
        1).write.mode("overwrite").json(f"{path.rstrip('/')}/columns")
    for arm, m in models.items():
        m.model.write().overwrite().save(f"{path.rstrip('/')}/arm{arm}")
    return path


def load_models(path: str, spark: SparkSession | None = None) -> dict[int, ArmModel]:
    """Load both arms' pipelines saved by :func:`save_models`; the path is all it takes."""
    root, spark = path.rstrip("/"), spark or SparkSession.getActiveSession()
    saved = spark.read.schema("arm int, numeric array<string>, text array<string>").json(f"{root}/columns").collect()
    return {r.arm: ArmModel(r.arm, PipelineModel.load(f"{root}/arm{r.arm}"), r.numeric, r.text) for r in saved}


def category_indicators(fit_df: DataFrame, apply_df: DataFrame, column: str, id_col: str = "client_id") -> DataFrame:
    """``id, category, value``: indicators over the categories seen in ``fit_df``, in byte order.

    An unseen value gives 0 for every category.
    """
    prefixed = F.concat(F.lit(CATEGORY_PREFIX), F.col(column)).alias("_category")
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="_category", outputCol="_index", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCol="_index", outputCol="_onehot", dropLast=True)])
    model = pipe.fit(fit_df.where(F.col(column).isNotNull()).select(prefixed))
    labels = [v[len(CATEGORY_PREFIX):] for v in model.stages[0].labels]
    enc = model.transform(apply_df.select("*", prefixed))
    arr = vector_to_array("_onehot")
    return enc.select(id_col, F.posexplode(arr).alias("_pos", "value")).select(
        id_col, F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("_pos") + 1).alias("category"),
        F.col("value").cast("int").alias("value"))
