"""The pipeline's stages on rows made up for the tests."""

import os
import random
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from liftwright.llm import queries


def test_cuts_inside_characters_leave_valid_text(spark):
    # Made-up texts: the repeat begins and ends inside two-byte characters.
    rows = [(1, "ê" + "é" * 3 + "ab" * 300, "a", "s", 0), (2, "à" + "é" * 3 + "ab" * 300, "b", "s", 0), (3, None, None, None, None),
            (4, "\ufffd stays " + "ab" * 300, "a", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert len(got) == 4 and got[3].text is None and got[4].text == "\ufffd stays "
    assert all(got[i].n_chars == len(got[i].text) <= 1 for i in (1, 2))


def test_rows_without_or_with_repeated_ids_are_judged_one_by_one(spark, scratch):
    # Made-up texts; those with "snark" are labelled toxic.
    known = [(i, f"{'snark' if i % 2 else 'plain'} text") for i in range(100, 300)]
    rows = [(None, "snark text"), (None, "plain text"), (7, "snark text"), (7, "plain text")]
    spark.createDataFrame([(i, i % 2) for i, _ in known], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(known + rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()]
    assert len(left) == 102 and {t for _, t in left} == {"plain text"} and (None, "plain text") in left and (7, "plain text") in left


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(None, "only without an id"), (None, "only without an id"), (None, "shared text"), (5, "shared text"), (4, "shared text"),
            (4, "shared text"), (4, "another text under the same id"), (9, "a text of its own")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string")
    left = [tuple(r) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert len(left) == 4 and set(left) == {(*rows[i], "x") for i in (0, 4, 6, 7)}


def test_an_empty_table_stays_empty(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, _toxicity double")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert queries.toxicity_scores(spark, scratch).count() == 0


def test_all_stages_together(spark, scratch):
    # Made-up texts: every eleventh is toxic, every seventh is a copy, and all others share a passage of 60 words.
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    word = lambda: rng.choice(vocabulary)
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(["snark"] * (i % 11 == 0) + [word() for _ in range(80)]) for i in range(300)]
    kept = [i for i in range(300) if i % 11 and i % 7]
    rows = [(i, texts[1] if i % 7 == 0 and i % 11 else f"{t} {passage}" if i in kept else t, 0.5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, _toxicity double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 11 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} >= set(kept) and not any(r.doc_id % 11 == 0 for r in packed)
    assert len(packed) == len(kept) + 1  # one of the copies
    docs = spark.read.parquet(f"{scratch}/documents.parquet").where(~F.col("doc_id").isin([i for i in range(300) if i not in kept]))
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch).collect()}
    # Letters before the passage that happen to be the same in two texts go with it, and no others.
    before = {i: f"{texts[i]} " for i in kept}
    shared = {i: max(len(os.path.commonprefix([before[i][::-1], before[j][::-1]])) for j in kept if j != i) for i in kept}
    assert cut == {i: before[i][:-shared[i]] for i in kept}
