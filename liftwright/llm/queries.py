"""Each operator applied to a folder of tables: ``(spark, data_dir) -> DataFrame``.

Texts and vectors are read whole. Results carry ids and digests, so that large
outputs can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.llm import (
    centroids,
    chat,
    encode,
    exact_search,
    importance,
    near_search,
    packing,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    toxicity,
)
from liftwright.session import ensure_checkpoint_dir, new_run_dir

VOCABULARY = "word_bpe_49k.json"
CONTEXT = 2048  # tokens that a model reads at once
BATCH_TOKENS = 65_536
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ids = encode.encode(_table(spark, data_dir, "documents"), tokenizer_path())
    return encode.decode(ids, tokenizer_path()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> F.Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted to the labelled documents that are not held out."""
    ensure_checkpoint_dir(spark)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    if docs.isEmpty():
        return docs.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = toxicity.fit_toxicity(docs.where(~held_out()).join(_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id"))
    scored = toxicity.score_toxicity(docs, model, out="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is cut because 400 or more of its bytes repeat elsewhere, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of a turn table and digest what is read back from the training text."""
    formatted = chat.format_chats(chat.conversation_records(turns), "conv_id", "record").checkpoint()
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat.read_chats(formatted, "conv_id").join(formatted.select("conv_id", "formatted"), "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return near_search.near_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth vector, exactly."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and describe each document as read back from them."""
    folder = token_files.write_token_files(
        _table(spark, data_dir, "documents"), tokenizer_path(), new_run_dir(spark, "tokens"), end_id=END_ID)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Length bucket and batch of every document, by its number of tokens."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = token_counts.count_tokens(docs, tokenizer_path()).select("doc_id", "n_tokens")
    return packing.pack(sizes.checkpoint(), BATCH_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """`pack_documents` over the documents table."""
    return pack_documents(_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _spans_of(*kinds: str) -> F.Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _span_list(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 64-component vector's cluster of 40, with its distance and a digest of the cluster's centroid."""
    ensure_checkpoint_dir(spark)
    vectors = _table(spark, data_dir, "embeddings")
    middle = centroids.fit_centroids(vectors, k=40, rounds=5, length=64)
    assigned = centroids.assign_clusters(vectors, middle).checkpoint()
    digests = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(middle)], "cluster int, components string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia"))
    clusters = digests.join(sums, "cluster").crossJoin(total)  # a row for each centroid
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a collection like the benchmark texts, and the tenth of them that is drawn."""
    ensure_checkpoint_dir(spark)
    drawn = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
