"""Turn chat records of many layouts into marked training text, and read it back.

A record is JSON. The set of its nested field paths is hashed; the hash selects
a mapping that says which fields hold the turns. Fields that a layout does not name
make no difference to it. Adding a layout means adding a `Layout`, no code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain, combinations

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What readers of training text may take for control strings: any mark that opens with <| and those of other templates.
CONTROL = regex.compile(r"(?<=<)(\\*)(?=\||/?s>|<SYS>>|</SYS>>)|(?<=\[)(\\*)(?=/?INST\])")
ESCAPED = regex.compile(r"(?<=<)\\(\\*)(?=\||/?s>|<SYS>>|</SYS>>)|(?<=\[)\\(\\*)(?=/?INST\])")
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def as_text(value) -> str:
    """Text as it is, null as empty text, any other JSON value as JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value)


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    Either ``each`` names a list whose items hold ``role`` and ``text``, or
    ``fields`` lists, turn by turn, a role and the fields whose texts it joins
    by a blank line. Fields in ``optional`` may be absent.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        listed = {self.each, f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"} if self.each else set()
        return listed | {f for _, names in self.fields for f in names} | set(self.optional)

    def turns(self, record: dict) -> list[tuple[str, str]] | None:
        """The record's turns, or None if its list holds anything but objects."""
        if self.each:
            items = record[self.each]
            if items is not None and not (isinstance(items, list) and all(isinstance(t, dict) for t in items)):
                return None
            return [(as_text(t.get(self.role)), as_text(t.get(self.text))) for t in items or []]
        joined = ((role, [text for f in names if (text := as_text(record.get(f)))]) for role, names in self.fields)
        return [(role, "\n\n".join(texts)) for role, texts in joined if texts or role != "system"]


LAYOUTS = (
    Layout("turns", each="turns", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value"),
    Layout("prompt_completion", fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("prompt_response", fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all fields in a JSON value; ``[]`` stands for the items of a list."""
    if isinstance(value, dict):
        inner = {f"{at}.{k}".lstrip("."): v for k, v in value.items()}
        return set(inner) | set(chain.from_iterable(field_paths(v, p) for p, v in inner.items()))
    if isinstance(value, list):
        return set(chain.from_iterable(field_paths(v, f"{at}[]") for v in value))
    return set()


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)))


class LayoutTable:
    """Layouts by the hashes of the path sets that show them."""

    def __init__(self, layouts: tuple[Layout, ...], limit: int = 10_000):
        self.limit, self.chosen = limit, {}
        self.shown = []
        for layout in layouts:
            absent = chain.from_iterable(combinations(layout.optional, n) for n in range(len(layout.optional) + 1))
            sets = [layout.paths() - set(x) for x in absent] + ([{layout.each}] if layout.each else [])  # a list may be empty
            self.shown.append((layout, layout.paths(), {fingerprint(p) for p in sets}))

    def find(self, paths: set[str]) -> Layout | None:
        """The layout whose named fields the record has; of several, the one with the most. Each path set is looked up once."""
        key = fingerprint(paths)
        if key not in self.chosen:
            if len(self.chosen) >= self.limit:
                self.chosen.clear()
            fits = [(len(paths & named), layout) for layout, named, prints in self.shown if fingerprint(paths & named) in prints]
            self.chosen[key] = max(fits, key=lambda f: f[0], default=(0, None))[1]
        return self.chosen[key]


def escape(text: str) -> str:
    """Break every control string with a backslash after its first character; ones already broken get one more."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1] or m[2] or "", text)


def marked(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The training text of some turns, and the spans (start, end in code points) that a model is to learn."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_marked(text: str) -> list[dict]:
    """The turns that `marked` has written."""
    turns = (t.removeprefix(TURN).partition(TEXT) for t in text.split(END)[:-1])
    return [{"role": unescape(role), "text": unescape(body)} for role, _, body in turns]


def format_chats(records: DataFrame, id_col: str, record_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Training text of each chat record.

    Returns ``id_col``, layout (the mapping used), formatted, and loss_spans,
    the assistant texts' start and end in code points of ``formatted``. Null
    roles and texts count as empty, numbers and other values as their JSON text; a record without turns gives empty text. A
    record whose layout is unknown, whose list of turns holds anything but objects, or that is no JSON object, keeps its row
    with nulls. Repeated records stay; other columns are dropped.
    """

    def one(record: str, known: LayoutTable) -> dict:
        try:
            value = json.loads(record or "null")
        except (ValueError, RecursionError):
            value = None
        layout = known.find(field_paths(value)) if isinstance(value, dict) else None
        turns = layout.turns(value) if layout else None
        if turns is None:
            return {"layout": None, "formatted": None, "loss_spans": None}
        formatted, spans = marked([(ROLES.get(role, role), body) for role, body in turns])
        return {"layout": layout.name, "formatted": formatted, "loss_spans": spans}

    fields = [("layout", pa.string()), ("formatted", pa.string()),
              ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    def run(batches):
        known = LayoutTable(layouts)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = pa.RecordBatch.from_pylist([one(r, known) for r in part.column(1).to_pylist()], pa.schema(fields))
                yield pa.RecordBatch.from_arrays([part.column(0), *rows.columns], [id_col, *rows.schema.names])

    kind = records.schema[id_col].dataType.simpleString()
    return records.select(F.col(id_col), F.col(record_col).cast("string").alias("_record")).mapInArrow(
        run, f"`{id_col}` {kind}, layout string, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def read_chats(formatted: DataFrame, id_col: str) -> DataFrame:
    """Read `format_chats` output back: ``id_col``, turns (role, text) and loss_text, all text under the loss spans."""
    fields = [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string())]

    def run(batches):
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            rows = [
                {"turns": t and read_marked(t), "loss_text": t and "".join(unescape(t[x["start"] : x["end"]]) for x in s)}
                if t else {"turns": t if t is None else [], "loss_text": t} for t, s in zip(texts, spans)
            ]
            read = pa.RecordBatch.from_pylist(rows, pa.schema(fields))
            yield pa.RecordBatch.from_arrays([batch.column(0), *read.columns], [id_col, *read.schema.names])

    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(id_col, "formatted", "loss_spans").mapInArrow(
        run, f"`{id_col}` {kind}, turns array<struct<role:string,text:string>>, loss_text string")


def conversation_records(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One JSON record per conversation from a table with a row for each turn (turn, role, text).

    Turns go by number, missing numbers first; equal numbers by role, then text.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    slim = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    record = F.to_json(F.struct(slim.alias("turns")), {"ignoreNullFields": "false"})
    return turns.groupBy(id_col).agg(record.alias("record"))
