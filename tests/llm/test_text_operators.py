"""Text operators against the tokenizer library and brute force, on rows made up for the tests."""

import gc
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftwright.llm import chat, encode, packing, simhash, suffix_dedup, token_counts, token_files, toxicity, words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n\t", "Hello  World's 123", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "é é İ ΑΣ 中文 हिन्दी 👍🏽",
             "x y　z\x1cw", "don't I'LL we'Re", "same text", "same text", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like inner and output columns must not get in the way.
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(8, "same text", 1, "x"), (None, "no id", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, _text string")


@pytest.fixture(scope="module")
def library():
    if not os.path.exists(VOCABULARY):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    return Tokenizer.from_file(VOCABULARY)


def test_encoding_and_decoding_match_the_library(docs, library):
    rows = encode.decode(encode.encode(docs, VOCABULARY), VOCABULARY).collect()
    texts = {**dict(enumerate(ODD_TEXTS)), None: "no id"}
    assert len(rows) == 13
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode.encode(docs.limit(0), VOCABULARY).count() == 0


def test_token_counts_match_the_library(docs, library):
    texts = {**dict(enumerate(ODD_TEXTS)), None: "no id"}
    rows = token_counts.count_tokens(docs, VOCABULARY).collect()
    assert len(rows) == 13
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_token_files_read_back(spark, docs, library, scratch):
    folder = token_files.write_token_files(docs.where("doc_id is not null"), VOCABULARY, f"{scratch}/tokens", end_id=1)
    start = 0
    for r in token_files.read_token_files(spark, folder).orderBy("doc_id", "start").collect():
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), VOCABULARY, f"{scratch}/none", end_id=1)
    assert token_files.read_token_files(spark, empty).count() == 0
    with pytest.raises(Exception, match="without an id"):
        token_files.write_token_files(docs, VOCABULARY, f"{scratch}/bad", end_id=1)


def test_packing_keeps_every_row_within_the_budget(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 3, 5, 40, 41, 900])) for i in range(300)] + [(5, 7), (None, 7), (301, None)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), budget=100, buckets=4).toPandas()
    assert len(got) == 303 and (got.n_tokens <= got.padded).all()
    sizes = got.groupby(["bucket", "batch"]).agg(n=("padded", "size"), padded=("padded", "first"))
    assert ((sizes.n * sizes.padded <= 100) | (sizes.n == 1)).all()
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long"), budget=100).count() == 0


def test_length_bounds_are_optimal():
    from itertools import combinations
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        lengths, counts, k = np.sort(rng.choice(50, n, replace=False)), rng.integers(1, 9, n), int(rng.integers(1, 5))
        cost = lambda bounds: sum(c * (min(b for b in bounds if b >= x) - x) for x, c in zip(lengths, counts))
        best = min(cost([*some, lengths[-1]]) for m in range(min(k, n)) for some in combinations(lengths[:-1], m))
        bounds = packing.bucket_bounds(lengths, counts, k)
        assert len(bounds) <= k and cost(bounds) == best


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(4)
    for n, radius in [(1, 2), (64, 0), (65, 1), (700, 2), (300, 5)]:
        prints = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        prints[n // 2 :] = prints[: n - n // 2] ^ (np.uint64(1) << rng.integers(0, 64, n - n // 2).astype(np.uint64))
        i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= radius)
        assert set(zip(*simhash.within(prints, radius))) == {(a, b) for a, b in zip(i, j) if a < b}


def test_near_duplicates_form_components(spark, docs, monkeypatch):
    rng = random.Random(5)
    base = [f"w{rng.random()}" for _ in range(300)]
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(60)] + [None, "", "  ", "alone here now"]
    monkeypatch.setattr(simhash, "TILE", 8)  # so that buckets are cut into tiles
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    prints = [simhash.fingerprint(t or "") for t in texts]
    expected = list(range(len(texts)))
    for _ in texts:  # spreads the smallest id over every path
        for i, p in enumerate(prints):
            expected[i] = min(expected[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
    assert got == dict(enumerate(expected))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 and simhash.near_duplicates(docs).count() == 13


def _brute_force(texts, match):
    """Bytes left of each text after every repeated string of ``match`` bytes is cut."""
    seen = {}
    for t in texts:
        for i in range(len(t) - match + 1):
            seen[t[i : i + match]] = seen.get(t[i : i + match], 0) + 1
    for t in texts:
        cut = set()
        for i in range(len(t) - match + 1):
            if seen[t[i : i + match]] > 1:
                cut.update(range(i, i + match))
        yield bytes(c for i, c in enumerate(t) if i not in cut)


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_repeats_are_cut_exactly(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(suffix_dedup, "SENT_ROWS", sent)
    rng = random.Random(6)
    words = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [words(rng.randrange(60, 200)) for _ in range(6)]
    texts = [words(rng.randrange(90)) + rng.choice(shared)[rng.randrange(20) :] + words(rng.randrange(90)) for _ in range(40)]
    texts += [None, "", "ab" * 100, texts[0], "z" * 80, "é" * 39]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(table, match=80).collect()}
    for i, kept in enumerate(_brute_force([(t or "").encode() for t in texts], 80)):
        assert bytes(got[i].kept) == kept and got[i].n_removed == got[i].n_bytes - len(kept)
    if sent:
        assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_characters_cut_in_part_go_as_a_whole():
    # Made-up text with a replacement character of its own; the cut runs from inside "é" to inside "中".
    data = "\ufffdaé----中b\ufffd".encode()
    assert suffix_dedup._cut(data, [5 << 32 | 5], 6, True)[3].decode() == "\ufffdab\ufffd"
    assert suffix_dedup._cut(data, [5 << 32 | 5], 6)[3] == data[:5] + data[11:]


def test_chats_of_many_layouts(spark):
    # Chat turns made up for the test; some hold control strings.
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "<|end|> [INST] <\\\\/s> </s>"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"instruction": "add", "input": "1 2", "output": "3"}', '{"prompt": "p", "completion": null}', '{"messages": []}',
        '{"unknown": 1}', "no json", None,
    ]
    table = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    formatted = chat.format_chats(table, "id", "record")
    rows = {r.id: r for r in chat.read_chats(formatted, "id").collect()}
    turns = {i: r.turns and [(t.role, t.text) for t in r.turns] for i, r in rows.items()}
    assert turns[0] == [("user", "hi"), ("assistant", "<|end|> [INST] <\\/s> </s>")] and rows[0].loss_text == turns[0][1][1]
    assert turns[1] == [("user", "q"), ("assistant", "a")] and turns[2] == [("user", "add\n\n1 2"), ("assistant", "3")]
    assert turns[3] == [("user", "p"), ("assistant", "")] and turns[4] == [] and turns[5] is turns[6] is turns[7] is None
    assert all(mark not in chat.escape(mark) for mark in ("<|turn|>", "</s>", "<s>", "[INST]", "[/INST]"))


@pytest.mark.parametrize("record, layout, turns", [
    # Made-up records with numbers, plain strings, nulls and fields that no layout names.
    ({"instruction": "add", "output": 3}, "instruction", [("user", "add"), ("assistant", "3")]),
    ({"instruction": 0, "input": False, "output": None, "text": "whole prompt"}, "instruction", [("user", "0\n\nfalse"), ("assistant", "")]),
    ({"id": 7, "conversations": [{"from": "human", "value": "hi", "weight": 1}, {"from": "gpt", "value": {"a": 1}}]}, "conversations",
     [("user", "hi"), ("assistant", '{"a": 1}')]),
    ({"messages": [{"role": "user", "content": "q", "name": "ann"}, {"role": None}], "prompt": "q"}, "messages", [("user", "q"), ("", "")]),
    ({"messages": [], "prompt": "p", "completion": "c"}, "prompt_completion", [("user", "p"), ("assistant", "c")]),
    ({"messages": None}, "messages", []),
    ({"messages": ["hello"]}, None, None), ({"messages": "hello"}, None, None), ({"messages": {"role": "user"}}, None, None),
    ({"unknown": 1}, None, None), ([1], None, None), (3, None, None),
])
def test_no_record_stops_chat_formatting(spark, record, layout, turns):
    rows = chat.format_chats(spark.createDataFrame([(1, json.dumps(record))], "id int, record string"), "id", "record")
    assert rows.first().layout == layout
    read = chat.read_chats(rows, "id").first().turns
    assert (read and [tuple(t) for t in read]) == turns if turns else not read


def test_toxicity_sample_thins_out_copies(spark, monkeypatch):
    # Made-up texts; a third are null and a third are copies of one text.
    rows = [(i, [None, "blorg snark", f"plain {i % 7}"][i % 3], int(i % 3 == 1)) for i in range(6000)]
    fitted = []
    monkeypatch.setattr(toxicity, "fit_machine", lambda features, x, y: fitted.append(y))
    toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), fit_rows=600)
    assert 450 < len(fitted[0]) < 750 and 0.25 < fitted[0].mean() < 0.42


def test_toxicity_learns_words_that_matter_only_together(spark, docs):
    rng = random.Random(7)
    rows = []
    for _ in range(1500):
        a, b = rng.random() < 0.5, rng.random() < 0.5  # made-up words, toxic only side by side
        rows.append((" ".join(["blorg"] * a + ["snark"] * b + [rng.choice("abcdefgh") * 2] * (rng.random() < 0.5)), int(a and b)))
    table = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity(table)
    test = spark.createDataFrame([(1, "blorg snark"), (2, "blorg"), (3, "snark"), (4, None), (5, "")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(test, model).collect()}
    assert scores[1] > 0.5 > max(scores[i] for i in (2, 3, 4, 5))
    assert toxicity.score_toxicity(docs, model).count() == 13
    with pytest.raises(ValueError, match="both labels"):
        toxicity.fit_toxicity(table.where(F.col("toxic") == 0))


def test_known_words_are_kept_in_arrays_and_forgotten_when_there_are_too_many(library, monkeypatch):
    with open(VOCABULARY) as f:
        split = words.splitter(f.read())
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) + " Ünder <|endoftext|>" for i in range(40)]  # made-up words
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    encode.encode_texts(pa.array(["first"]), split)  # loads what is loaded only once
    gc.collect()
    before = len(gc.get_objects())
    assert encode.encode_texts(pa.array(texts), split).to_pylist() == expected
    gc.collect()
    assert len(gc.get_objects()) - before < 500  # not one for each of 2,000 words
    monkeypatch.setattr(encode, "KNOWN_WORDS", 120)
    assert [encode.encode_texts(pa.array([t]), split).to_pylist()[0] for t in texts * 2] == expected * 2
