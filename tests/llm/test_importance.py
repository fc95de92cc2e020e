"""Importance resampling against a plain loop, on texts made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from liftwright.llm import importance, queries
from liftwright.llm.ascii_words import split_words

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def buckets(text, n):
    w = words(text)
    runs = [" ".join(w[i : i + m]) for m in range(1, n + 1) for i in range(len(w) - m + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aZ09 .-\n\x7fÉé中  @[`{"), max_size=6))
def test_words_match_the_pattern(texts):
    array = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert [[w.decode() for w in row] for row in split_words(array).to_pylist()] == [words(t) for t in texts]


@given(st.lists(st.binary(max_size=200)))
def test_checksums_match_the_library(features):
    assert importance.checksums(pa.array(features, pa.binary())).tolist() == [zlib.crc32(f) for f in features]


def plain_sample(docs, target, n, percent, least):
    source, wanted = (Counter(b for t in texts for b in buckets(t, n)) for texts in ([t for _, t in docs], target))
    s, t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) for b in buckets(text, n))
        rows.append([i, len(buckets(text, n)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(rows)


def test_drawn_documents_match_a_plain_loop(spark):
    texts = [f"{'exam question' if i % 3 else 'idle talk'} number {i} " * (i % 7) for i in range(200)] + [None, "", "x" * 5000, "same words", "same words"]
    docs = list(enumerate(texts))
    target = ["Which EXAM question is this?", None, "another question"]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, weight int, _text string").repartition(4)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for n in (1, 3):
        got = importance.resample(table, aim, percent=15, least_words=8, longest=n)
        rows = sorted(list(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect())
        assert rows == plain_sample(docs, target, n, 15, 8)


def test_empty_tables_and_repeated_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "a b " * 10)] * 20 + [(None, "c " * 30)], "doc_id long, text string")
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/benchmark.parquet")
    assert queries.benchmark_like_documents(spark, scratch).count() == 0
    drawn = importance.resample(docs, docs.limit(0)).collect()
    assert len(drawn) == 21 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2]
