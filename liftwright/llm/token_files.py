"""Write token ids as flat binary files that readers map into memory, and read them back.

A corpus is a folder of parts in ascending id order. Part k has three files:

* ``part-k.tokens``: the token ids of all its documents, back to back, as
  little-endian unsigned integers of 16 bits, or 32 if the vocabulary needs it;
* ``part-k.offsets``: one 64-bit start per document plus the end, in tokens;
* ``part-k.ids``: the 64-bit document ids.

``manifest.json`` names the token width and, for each part, its documents, its
tokens and its base: the number of tokens in all parts before it.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwright.llm.encode import encode_texts
from liftwright.llm.words import read_text_file, slices, splitter


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> str:
    """Encode every whole text, append ``end_id`` to each, and write the corpus to the new folder ``folder``.

    Null and empty texts hold the end id alone. Rows are ordered by id, rows
    of one id by text; rows without an id cannot be stored and raise an error. A task
    writes under a name of its own and renames at the end, so a task that runs
    twice leaves one whole part. Returns ``folder``.
    """
    spark = docs.sparkSession
    text = read_text_file(spark, tokenizer)
    spec = spark.sparkContext.broadcast(text)
    width = 2 if max(splitter(text).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    store, root = _open(folder)
    store.create_dir(root)

    def run(batches):
        split, (store, root) = splitter(spec.value), _open(folder)
        part, attempt = f"part-{TaskContext.get().partitionId():06d}", uuid.uuid4().hex
        ids, lengths = [], []
        with store.open_output_stream(f"{root}/{part}.tokens-{attempt}") as out:
            for batch in batches:
                for piece in slices(batch, "_text"):
                    tokens = encode_texts(piece.column(1), split)
                    ends = tokens.offsets.to_numpy()[1:]
                    out.write(np.insert(tokens.values.to_numpy(), ends, end_id).astype(f"<u{width}").tobytes())
                    ids.append(piece.column(0).to_numpy())
                    lengths.append(np.diff(tokens.offsets.to_numpy()) + 1)
        ids = np.concatenate([np.empty(0, "<i8"), *ids]).astype("<i8")
        offsets = np.concatenate([[0], *lengths]).cumsum().astype("<i8")
        for name, data in (("offsets", offsets), ("ids", ids)):
            with store.open_output_stream(f"{root}/{part}.{name}-{attempt}") as out:
                out.write(data.tobytes())
        for name in ("tokens", "offsets", "ids"):
            store.move(f"{root}/{part}.{name}-{attempt}", f"{root}/{part}.{name}")
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [len(ids)], "tokens": [int(offsets[-1])]})

    checked = F.when(F.col(id_col).isNull(), F.raise_error(F.lit("a document without an id cannot be stored")))
    picked = docs.select(checked.otherwise(F.col(id_col).cast("long")).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    ordered = picked.repartitionByRange("_id").sortWithinPartitions("_id", "_text")
    parts = sorted(ordered.mapInArrow(run, "part string, docs bigint, tokens bigint").collect())  # a row for each part
    bases = accumulate((p.tokens for p in parts), initial=0)
    manifest = {"width": width, "parts": [p.asDict() | {"base": b} for p, b in zip(parts, bases) if p.docs]}
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (tokens of all documents before it), n_tokens and its ids.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit integers.
    A local or mounted part is mapped into memory, so only the pages in use are
    held; parts in other stores are read by ranges.
    """
    store, root = _open(folder)
    with store.open_input_stream(f"{root}/manifest.json") as source:
        manifest = json.loads(source.read())
    width = manifest["width"]

    def run(batches):
        store, root = _open(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for row in (r for b in batches for r in b.to_pylist()):
            name = f"{root}/{row['part']}"
            with store.open_input_file(f"{name}.offsets") as a, store.open_input_file(f"{name}.ids") as b:
                offsets, ids = np.frombuffer(a.read(), "<i8"), np.frombuffer(b.read(), "<i8")
            with pa.memory_map(f"{name}.tokens") if local else store.open_input_file(f"{name}.tokens") as tokens:
                for i in range(0, len(ids), 1000):
                    own = offsets[i : i + 1001]
                    flat = np.frombuffer(tokens.read_at(int(own[-1] - own[0]) * width, int(own[0]) * width), f"<u{width}")
                    cuts = ((own - own[0]) * 4).astype(np.int32)
                    data = pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(flat.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[i : i + 1000]), pa.array(own[:-1] + row["base"]), pa.array(np.diff(own)), data],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    parts = [(p["part"], p["base"]) for p in manifest["parts"]]
    listed = spark.createDataFrame(parts, "part string, base bigint").repartition(max(1, len(parts)), "part")
    return listed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
