"""Near duplicates by SimHash: fingerprints of word shingles, compared bit plane by bit plane."""

from __future__ import annotations

from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwright.llm.components import connected_components
from liftwright.llm.words import slices
from liftwright.session import ensure_checkpoint_dir

# Fingerprints of one bucket that are compared in one go; a larger bucket is dealt out as pairs of tiles.
TILE = 4096
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the hashes of its word shingles.

    Words are runs of bytes other than ASCII white space, A-Z in lower case; a
    hash is XXH64 with seed 42 of the words joined by spaces. Fewer words than
    a shingle count as one shingle; no words give 0.
    """
    words = text.encode().translate(LOWER).split()
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text; null counts as empty."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                prints = np.fromiter((fingerprint(t or "", shingle) for t in part.column(1).to_pylist()), "<u8", len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view("<i8"))], [id_col, "fingerprint"])

    picked = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of fingerprints that differ in at most ``radius`` bits.

    The fingerprints are stored as 64 bit planes, 64 fingerprints to a word. The
    distances from one fingerprint to all others grow together, plane by plane,
    in carry-save counters of a few bits; once all in a block exceed the radius,
    the block is abandoned.
    """
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))), axis=0, bitorder="little").T.copy().view("<u8")
    width = (radius + 1).bit_length()
    found = []
    for start in range(0, n, 256):
        own = bits[start : start + 256].astype(bool)
        left = start // 64  # earlier ones have been compared from the other side
        counters = np.zeros((width, len(own), planes.shape[1] - left), "<u8")
        over = np.zeros(counters.shape[1:], "<u8")
        for k in range(64):
            carry = planes[k, left:] ^ np.where(own[:, k, None], ~np.uint64(0), np.uint64(0))
            for counter in counters:
                counter[...], carry = counter ^ carry, counter & carry
            # Past the radius, or out of counter bits: the distance stays over.
            over |= carry | _exceeds(counters, radius)
            if k % 8 == 7 and (over == ~np.uint64(0)).all():
                break
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            i, j = i + start, j + left * 64
            keep = (i < j) & (j < n)
            found.append((i[keep], j[keep]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _exceeds(counters: np.ndarray, radius: int) -> np.ndarray:
    """Bit by bit, whether the counter is greater than the radius."""
    more, same = np.uint64(0), ~np.uint64(0)
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            same = same & counters[i]
        else:
            more = more | same & counters[i]
            same = same & ~counters[i]
    return more


def _forest(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the given ones connect, one fewer than the nodes of each component."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for a, b in zip(i.tolist(), j.tolist()):
        p, q = find(a), find(b)
        if p != q:
            root[max(p, q)] = min(p, q)
            kept.append((a, b))
    return kept


def _pieces(distinct: int, radius: int) -> list[list[int]]:
    """Sets of bits, at least one of which is equal in any two fingerprints within the radius.

    The 64 bits are cut into radius + extra pieces; at most ``radius`` of them
    can differ, so some ``extra`` pieces agree. More pieces make longer keys,
    which keeps buckets small as the number of fingerprints grows.
    """
    extra = 1
    while extra < 4 and 64 * extra / (radius + extra) < log2(max(distinct, 2)) - 2:
        extra += 1
    cuts = [round(64 * i / (radius + extra)) for i in range(radius + extra + 1)]
    pieces = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    return [[bit for piece in chosen for bit in piece] for chosen in combinations(pieces, extra)]


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one row for each distinct fingerprint, with its node id in
    ``node``. Fingerprints that agree on one of a few sets of bits meet in a
    bucket and are compared there. A bucket of over `TILE` fingerprints is cut
    into tiles; each pair of tiles is a group of its own, so no task holds more than two
    tiles of one bucket. Groups return a spanning forest, not all pairs.
    """
    masks = [sum(1 << b for b in bits) for bits in _pieces(prints.count(), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    keyed = prints.select("node", "fingerprint", F.inline(keys))
    large = keyed.groupBy("set", "key").count().where(F.col("count") > TILE)
    tiles = large.select("set", "key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(tiles, ["set", "key"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("set", "key", F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u"), "node", "fingerprint")
    )

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * TILE:
                held = yield from compare(held, False)
        yield from compare(held, True)

    def compare(held, last):
        """Links among the rows held, save the last group if it may go on; returns what is left of that group."""
        rows = pa.Table.from_batches(held) if held else None
        if not rows:
            return []
        group = np.stack([rows.column(c).to_numpy() for c in ("set", "key", "t", "u")])
        starts = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(0)]))
        end = len(rows) if last else int(starts[-1])
        edges = np.append(starts[starts < end], end)
        prints, nodes = rows.column("fingerprint").to_numpy(), rows.column("node").to_numpy()
        at = 0
        while at < len(edges) - 1:
            # Whole groups side by side, up to 512 rows or one larger group; comparing across groups does no harm.
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + 512, "right")) - 1)
            own = slice(edges[at], edges[to])
            links = _forest(*within(np.ascontiguousarray(prints[own]).view("<u8"), radius))
            if links:
                i, j = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[own][i]), pa.array(nodes[own][j])], ["a", "b"])
            at = to
        return rows.slice(end).to_batches()

    order = ["set", "key", "t", "u"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Per row ``id_col``, fingerprint (long) and component_id, the smallest id it is linked to over any steps.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Ids are whole numbers; rows without an id are left out of links and get a null component. Repeated ids keep
    their rows. Other columns are dropped.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs.select(F.col(id_col).cast("long"), text_col), id_col, text_col, shingle).checkpoint()
    nodes = prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("node")).checkpoint()
    linked = connected_components(links_within(nodes, radius))
    named = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    found = prints.join(named, "fingerprint", "left")
    component = F.when(F.col(id_col).isNotNull(), F.col("component_id"))
    return found.select(id_col, "fingerprint", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest id.

    Groups are those of `near_duplicates`, but every row counts as a document of
    its own: rows without an id are grouped too and stay only if no row of their group
    has one, and rows under one id are told apart by their texts. Of rows with the same id
    and text any one may stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # 96 bits stand for a row's id and text.
    own = {"_row_a": F.xxhash64(id_col, text_col), "_row_b": F.hash(text_col, id_col)}
    row = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), *[c.alias(n) for n, c in own.items()])
    prints = fingerprints(docs.select(row.alias("row"), text_col), "row", text_col, shingle)
    counted = prints.groupBy("fingerprint", "row").agg(F.count("*").alias("copies"))
    first = F.min(F.struct("row", "copies")).alias("first")
    nodes = counted.groupBy("fingerprint").agg(first).withColumn("node", F.col("fingerprint")).checkpoint()
    linked = connected_components(links_within(nodes, radius))
    grouped = nodes.join(linked, "node", "left").groupBy(F.coalesce("component", "node").alias("group")).agg(F.min("first").alias("first"))
    kept = docs.withColumns(own).join(grouped.select("first.row._row_a", "first.row._row_b", "first.copies").checkpoint(), list(own))
    several = kept.where("copies > 1").dropDuplicates(list(own))
    return kept.where("copies = 1").union(several).select(docs.columns)
