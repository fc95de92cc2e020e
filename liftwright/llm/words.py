"""Split texts into words and look each distinct word up once.

A batch of documents is split at ASCII white space and dictionary-encoded: its
distinct words form a small table, a function turns that table into values
(token ids, token counts), and the values are joined back by position. This is
sound for tokenizers that drop white space, because then no token spans two
words; `WordSplitter` refuses any other tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Texts are worked on in slices of about this many bytes, so memory follows the slice, not the batch.
SLICE_BYTES = 4 << 20
# Words made of these characters read the same under every Unicode version; all others go through the library.
PLAIN_WORDS = regex.compile("[!-~¡-¬®-ɏ\n]*")
# Marks a unit that is one added token rather than text to merge.
ADDED = "\0"


def read_text_file(spark, path: str) -> str:
    """A small text file (a vocabulary), read through Spark so that any file system works."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class WordSplitter:
    """Cuts words into the units that a byte-pair vocabulary merges independently."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" a\n b ") != ids("a") + ids("b"):
            raise ValueError("the tokenizer keeps white space; words cannot be looked up one by one")
        spec = json.loads(tokenizer_json)
        self.config = spec["model"]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._added = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self._units = self._plain_pattern(spec)

    @staticmethod
    def _plain_pattern(spec: dict) -> regex.Pattern | None:
        """The split pattern, if all the tokenizer does besides is lower-casing; None asks the library for every word."""
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return None
        split, byte_level = cuts
        if not split["invert"] or split["behavior"] != "Removed" or byte_level["use_regex"] or byte_level["add_prefix_space"]:
            return None
        return regex.compile(split["pattern"]["Regex"] + r"|\n")

    def units(self, words: list[str]) -> list[list[str]]:
        """Byte-level units of each word; an added token is one unit after `ADDED`."""
        joined = "\n".join(words)
        if self._units is not None and PLAIN_WORDS.fullmatch(joined) and not self._added.search(joined):
            return self._plain_units(joined)
        plain = [self._units is not None and bool(PLAIN_WORDS.fullmatch(w)) and not self._added.search(w) for w in words]
        quick = iter(self._plain_units("\n".join(w for w, p in zip(words, plain) if p)))
        return [next(quick) if p else self._library_units(w) for w, p in zip(words, plain)]

    def _plain_units(self, joined: str) -> list[list[str]]:
        out: list[list[str]] = [[]]
        word = out[0]
        for unit in self._units.findall(joined.lower()):
            if unit == "\n":
                word = []
                out.append(word)
            else:
                word.append(unit if unit.isascii() else "".join(map(BYTE_LETTERS.__getitem__, unit.encode())))
        return out

    def _library_units(self, word: str) -> list[str]:
        out, at = [], 0
        for match in [*self._added.finditer(word), None]:
            text = word[at : match.start() if match else len(word)]
            if text:
                if self.tokenizer.normalizer:
                    text = self.tokenizer.normalizer.normalize_str(text)
                out += [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if match:
                out.append(ADDED + match[0])
                at = match.end()
        return out


class UnitTable:
    """Values of units seen so far by this worker, forgotten and rebuilt when it holds `limit` of them."""

    def __init__(self, value: Callable[[str], object], limit: int = 200_000):
        self.value, self.limit, self.seen = value, limit, {}

    def __getitem__(self, unit: str):
        found = self.seen.get(unit)
        if found is None:
            if len(self.seen) >= self.limit:
                self.seen.clear()
            found = self.seen[unit] = self.value(unit)
        return found


@lru_cache(maxsize=2)
def splitter(tokenizer_json: str) -> WordSplitter:
    """One splitter for each tokenizer and worker process."""
    return WordSplitter(tokenizer_json)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(sizes):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield batch.slice(start)


def per_word(texts: pa.Array, values: Callable[[list[str]], pa.Array]) -> pa.ListArray:
    """For each text, the values of its words in order.

    ``values`` gets the distinct words of these texts and returns one value for
    each; a null text has no words.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    table = words.flatten().dictionary_encode()
    offsets = pc.subtract(words.offsets, words.offsets[0])
    return pa.ListArray.from_arrays(offsets, values(table.dictionary.to_pylist()).take(table.indices))
