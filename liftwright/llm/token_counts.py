"""Count the tokens of texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.words import ADDED, BYTE_LETTERS, UnitTable, WordSplitter, per_word, read_text_file, slices, splitter


class MergeCounter:
    """Counts what remains of a unit after merging its lowest-ranked adjacent pair again and again.

    The symbols form a doubly linked list; a heap holds the ranks of the pairs
    now adjacent. Of equal ranks the leftmost merges first.
    """

    def __init__(self, model: dict):
        vocab, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ", 1) if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): (i, vocab[a + b]) for i, (a, b) in enumerate(pairs)}
        letters = BYTE_LETTERS.values()
        self.inner = {c: vocab[c] for c in letters if c in vocab}
        self.last = {c: vocab[c + self.end] for c in letters if c + self.end in vocab}

    def count(self, unit: str) -> int:
        symbols = [self.inner[c] for c in unit[:-1]]
        symbols.append(self.last[unit[-1]])
        size = left = len(symbols)
        rank = self.rank.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # A heap entry is (rank, position, merged symbol) of a pair that was adjacent when pushed.
        heap = [(found[0], i, found[1]) for i in range(size - 1) if (found := rank((symbols[i], symbols[i + 1])))]
        heapify(heap)
        while heap:
            order, i, merged = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j == size or rank((symbols[i], symbols[j]), (-1,))[0] != order:
                continue  # one side has merged since
            symbols[i], symbols[j] = merged, -1
            left -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if found := rank((merged, symbols[k])):
                    heappush(heap, (found[0], i, found[1]))
            h = before[i]
            if h >= 0 and (found := rank((symbols[h], merged))):
                heappush(heap, (found[0], h, found[1]))
        return left


_tables: dict[int, UnitTable] = {}


def _unit_counts(split: WordSplitter) -> UnitTable:
    if id(split) not in _tables:
        count = MergeCounter(split.config).count
        _tables[id(split)] = UnitTable(lambda u: 1 if u.startswith(ADDED) else count(u), limit=1_000_000)
    return _tables[id(split)]


def count_texts(texts: pa.Array, split: WordSplitter) -> np.ndarray:
    """Number of tokens of each text."""
    table = _unit_counts(split)
    found = per_word(texts, lambda words: pa.array([sum(map(table.__getitem__, u)) for u in split.units(words)], pa.int64()))
    total = np.concatenate([[0], np.cumsum(found.values.to_numpy(zero_copy_only=False))])
    ends = found.offsets.to_numpy()
    return total[ends[1:]] - total[ends[:-1]]


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer`` is the path of a tokenizers JSON file whose tokens never span
    white space. Special strings inside texts count as one token, added start
    and end tokens are not counted. Null and empty texts have 0 bytes and 0
    tokens. Repeated rows stay; other columns are dropped.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_text_file(docs.sparkSession, tokenizer))

    def run(batches):
        split = splitter(spec.value)
        for batch in batches:
            for part in slices(batch, "_text"):
                counts = pa.array(count_texts(part.column(2), split), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], [id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    picked = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(run, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
