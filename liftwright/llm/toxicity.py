"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from xxhash import xxh3_64_intdigest

from liftwright.llm.words import per_word, slices

HASHED = 1 << 20
# Labelled rows that are fitted, at most about; of more, a sample.
FIT_ROWS = 30_000
LETTERS = regex.compile(r"\p{L}+")


def term_hashes(word: str) -> list[int]:
    """Hashes of the lower-case letter runs of a word, and of the first 4 to 6 letters of longer ones.

    The beginnings stand for families of words that differ in their endings.
    """
    found = []
    for run in LETTERS.findall(word.lower()):
        found.append(xxh3_64_intdigest(run) % HASHED)
        found += [xxh3_64_intdigest(run[:n] + "-") % HASHED for n in (4, 5, 6) if len(run) > n]
    return found


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of single features, and coordinates whose products weigh pairs of features that occur together."""

    features: np.ndarray  # term hashes, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - x @ self.factors**2).sum(1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -40, 40)))


def fit_machine(features: np.ndarray, x: np.ndarray, y: np.ndarray, factors: int = 4, steps: int = 300,
                rate: float = 0.05, penalty: float = 1e-5, seed: int = 5) -> FactorizationMachine:
    """Minimise the log loss plus an L2 penalty over rows ``x`` (0 or 1 for each feature), by Adam on all rows."""
    rng = np.random.default_rng(seed)
    n = x.shape[1]
    # Rows with the same features count as one row of their number and mean label.
    _, kept, group, size = np.unique(np.packbits(x > 0, axis=1), axis=0, return_index=True, return_inverse=True, return_counts=True)
    x, share, y = x[kept], size / len(y), np.bincount(group.ravel(), y) / size
    theta = np.concatenate([[np.log((y @ share + 1e-6) / (1 - y @ share + 1e-6))], np.zeros(n), rng.normal(0, 0.01, n * factors)]).astype(np.float32)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        machine = FactorizationMachine(features, theta[0], theta[1 : n + 1], theta[n + 1 :].reshape(n, factors))
        error = ((machine.score(x) - y) * share).astype(np.float32)
        sums = x @ machine.factors
        slopes = x.T @ (error[:, None] * sums) - machine.factors * (x.T @ error)[:, None]
        gradient = np.concatenate([[error.sum()], x.T @ error, slopes.ravel()])
        gradient[1:] += penalty * theta[1:]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(features, float(theta[0]), theta[1 : n + 1], theta[n + 1 :].reshape(n, factors))


def _hashed_terms(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """label and the distinct term hashes of each text."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                found = per_word(part.column(1), lambda words: pa.array(list(map(term_hashes, words)), pa.list_(pa.int32())))
                starts = found.values.offsets.to_numpy()[found.offsets.to_numpy()]
                row = np.repeat(np.arange(len(part)), np.diff(starts))
                pairs = np.unique(row * HASHED + found.values.flatten().to_numpy())
                cuts = np.searchsorted(pairs, np.arange(len(part) + 1) * HASHED).astype(np.int32)
                terms = pa.ListArray.from_arrays(cuts, (pairs % HASHED).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), terms], ["label", "terms"])

    picked = docs.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("_text"))
    return picked.mapInArrow(run, "label int, terms array<int>")


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", selected: int = 400,
                 fit_rows: int = FIT_ROWS, id_col: str = "doc_id") -> FactorizationMachine:
    """Fit a factorization machine to texts labelled 1 (toxic) or 0.

    The ``selected`` hashed terms that tell the labels apart best (by chi-square
    over the fitted rows) are its features. Rows without a label are ignored;
    of more than ``fit_rows`` rows a sample of about that size is fitted, drawn by
    ``id_col`` and text so that copies of a text are thinned out like all other rows. Both
    labels must occur.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(label_col).cast("int")).count().collect()}
    if len(counts) < 2:
        raise ValueError("fitting needs texts of both labels")
    total = sum(counts.values())
    if total > fit_rows:
        rows = rows.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(total)) < fit_rows)
    rows = _hashed_terms(rows, text_col, label_col).checkpoint()
    n, toxic = rows.agg(F.count("label"), F.sum("label")).first()
    seen = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("label").alias("n"), F.sum("label").alias("a"))
    expected = F.col("n") * toxic / n
    chi = (F.col("a") - expected) ** 2 / (expected * (1 - F.col("n") / n) * (1 - toxic / n))
    best = seen.where(F.col("n").between(3, n - 1)).orderBy(chi.desc(), "term").limit(selected).toArrow()
    features = np.sort(best.column("term").to_numpy())
    known = F.array(*[F.lit(int(f)) for f in features]).cast("array<int>")
    table = rows.select("label", F.array_intersect("terms", known).alias("terms")).toArrow()
    x = np.zeros((len(table), len(features)), np.float32)
    terms = table.column("terms").combine_chunks()
    x[np.repeat(np.arange(len(x)), np.diff(terms.offsets.to_numpy())), np.searchsorted(features, terms.flatten().to_numpy())] = 1
    return fit_machine(features, x, table.column("label").to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text",
                   out: str = "toxicity", keep: Sequence[str] = ()) -> DataFrame:
    """``id_col`` and the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without known terms. Repeated
    rows stay. Of the other columns, those named in ``keep`` follow unchanged.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        model = sent.value
        place = {f: i for i, f in enumerate(model.features.tolist())}

        def known(words: list[str]) -> pa.Array:
            return pa.array([[place[t] for t in term_hashes(w) if t in place] for w in words], pa.list_(pa.int32()))

        for batch in batches:
            for part in slices(batch, "_text"):
                found = per_word(part.column(1), known)
                starts = found.values.offsets.to_numpy()[found.offsets.to_numpy()]
                terms = found.values.flatten().to_numpy()
                scores = []
                for i in range(0, len(part), 2000):
                    own = starts[i : i + 2001]
                    x = np.zeros((len(own) - 1, len(place)), np.float32)
                    x[np.repeat(np.arange(len(x)), np.diff(own)), terms[own[0] : own[-1]]] = 1
                    scores.append(model.score(x).astype(np.float64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.concatenate(scores)), *part.columns[2:]], schema.names)

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add(out, DoubleType())
    for column in keep:
        schema = schema.add(column, docs.schema[column].dataType)
    rest = [F.col(c).alias(f"_rest_{i}") for i, c in enumerate(keep)]
    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"), *rest).mapInArrow(run, schema)
