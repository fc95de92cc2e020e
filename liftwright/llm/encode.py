"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.words import ADDED, UnitTable, WordSplitter, per_word, read_text_file, slices, splitter

# Words whose ids a worker keeps.
KNOWN_WORDS = 700_000
_tables: dict[int, "WordIds"] = {}


class WordIds:
    """Token ids of the words that a worker has met, by the vocabulary's own merges; forgotten when there are too many.

    The ids of all words lie in one array, in which each word has a place: a list for every word would take several times
    the memory, and Python's garbage collector would go through all of them again and again.
    """

    def __init__(self, split: WordSplitter):
        merge = split.tokenizer.model.tokenize
        self.split = split
        self.units = UnitTable(lambda u: (split.added[u[1:]],) if u.startswith(ADDED) else tuple([t.id for t in merge(u)]))
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1 << 16, np.int32), np.empty(1 << 18, np.int32)

    def add(self, words: list[str]) -> None:
        found = [[self.units[u] for u in own] for own in self.split.units(words)]
        known = len(self.places)
        ends = self.ends[known] + np.cumsum([sum(map(len, own)) for own in found], dtype=np.int64)
        self.ends = self._room(self.ends, known + len(words) + 1)
        self.ids = self._room(self.ids, int(ends[-1]))
        self.ids[self.ends[known] : ends[-1]] = np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)
        self.ends[known + 1 : known + len(words) + 1] = ends
        self.places.update(zip(words, range(known, known + len(words))))

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        """The array itself or, if it is too short, a longer one that begins like it."""
        if size <= len(array):
            return array
        longer = np.empty(size + size // 2, array.dtype)
        longer[: len(array)] = array
        return longer

    def find(self, words: list[str]) -> pa.Array:
        """The place of each of these distinct words."""
        new = [w for w in words if w not in self.places]
        if len(self.places) + len(new) > KNOWN_WORDS:
            self.clear()
            new = words
        if new:
            self.add(new)
        return pa.array(np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)))

    def lists(self) -> pa.ListArray:
        """The ids of the word at each place."""
        known = len(self.places)
        return pa.ListArray.from_arrays(pa.array(self.ends[: known + 1]), pa.array(self.ids[: self.ends[known]]))


def encode_texts(texts: pa.Array, split: WordSplitter) -> pa.ListArray:
    """Token ids of each text; every distinct word among the texts is looked up once."""
    if id(split) not in _tables:
        _tables[id(split)] = WordIds(split)
    table = _tables[id(split)]
    words = per_word(texts, table.find)
    tokens = table.lists().take(words.values)
    starts = pc.subtract(tokens.offsets, tokens.offsets[0])
    return pa.ListArray.from_arrays(starts.take(words.offsets), tokens.flatten())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", out: str = "ids") -> DataFrame:
    """Token ids of every whole text, as the library gives them without added start and end tokens.

    ``tokenizer`` is the path of a tokenizers JSON file whose tokens never span
    white space. A null or empty text has no ids. Special strings inside texts
    become their special ids. Rows stay as they are, repeated ones too; only
    ``id_col`` and the new column ``out`` are returned.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_text_file(docs.sparkSession, tokenizer))

    def run(batches):
        split = splitter(spec.value)
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part.column(0), encode_texts(part.column(1), split)], [id_col, out])

    picked = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{out}` array<int>")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Text of every id sequence: each id joined to its piece, pieces separated by spaces.

    This is what the library returns, special pieces kept, for a tokenizer that
    has no decoder of its own; others are refused. Null and empty sequences give
    empty text, ids outside the vocabulary give nothing. The piece table is as
    large as the vocabulary, whatever the data. All columns are kept; a column
    named like ``out`` is replaced.
    """
    spec = json.loads(read_text_file(encoded.sparkSession, tokenizer))
    if spec.get("decoder"):
        raise ValueError("only tokenizers without a decoder of their own can be decoded by joining pieces")
    by_id = {i: piece for piece, i in spec["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"] for t in spec.get("added_tokens", [])}
    pieces = encoded.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id) + 1)])

    def run(batches):
        table = pa.array(pieces.value, pa.string())
        for batch in batches:
            ids = batch.column(ids_col)
            for start in range(0, len(ids), 500):
                part = ids.slice(start, 500)
                known = pc.if_else(pc.less(part.flatten(), len(table)), part.flatten(), None)
                lengths = pc.fill_null(pc.list_value_length(part), 0)
                offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(lengths.cast(pa.int64()))])
                found = pa.ListArray.from_arrays(offsets.cast(pa.int32()), table.take(known))
                if found.values.null_count:
                    found = pa.array([[p for p in row if p is not None] for row in found.to_pylist()], pa.list_(pa.string()))
                rest = batch.slice(start, 500)
                columns = {n: rest.column(n) for n in batch.schema.names if n != out}
                yield pa.RecordBatch.from_pydict(columns | {out: pc.binary_join(found, " ")})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != out]
    return encoded.mapInArrow(run, ", ".join([*kept, f"`{out}` string"]))
