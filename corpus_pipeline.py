"""Clean a document table in stages: toxic texts, near duplicates and repeated passages go, the rest is packed.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it works on all that the stage before
has kept. `run` writes each result to the shared work folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.llm import queries, simhash, suffix_dedup, toxicity
from liftwright.session import ensure_checkpoint_dir, new_run_dir

# 98 of 100 runs of 50 words are at least this long; single repeated lines are shorter.
PASSAGE = 256


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted to the labels finds toxic; each row is judged by its own text, with or without an id.

    An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    ensure_checkpoint_dir(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where(~queries.held_out()).select("doc_id", "text").join(labels, "doc_id"))
    rest = [c for c in docs.columns if c != "doc_id"]
    score = max(docs.columns, key=len) + "_score"  # no column of the documents has this name
    return toxicity.score_toxicity(docs, model, out=score, keep=rest).where(F.col(score) < 0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or one without an id if none has any."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of `PASSAGE` or more bytes that occur more than once, and characters broken by a cut."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    rows = docs.select("doc_id", "text", rest.alias("rest"), F.col("text").isNull().alias("blank"))
    cut = suffix_dedup.remove_repeats(rows, match=PASSAGE, keep=["rest", "blank"], characters=True)
    cut = cut.select("doc_id", F.when(~F.col("blank"), F.col("kept").cast("string")).alias("text"), "rest")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Length bucket and batch of every document that is left."""
    return queries.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
