"""A purchase log as sums per client and item, which can be added up again.

Every feature of a client's history follows from the lines summed by client
and item: by receipt, product, store and day. These sums are far fewer than
the lines, and sums of sums are sums: `item_totals` takes single lines as well
as ledger rows. So one scan of the log serves a batch job, a ledger cut
at several dates serves a profile for each of them, and a stream only adds ledger
rows for the lines that are new.

The lines of a client are dealt out to one task, which sums them without another shuffle. Those of a card that holds
a large share of all lines are spread over many tasks by client, kind of item and item (see `per_client`).
Money is summed in millionths, as whole numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwright.functions import ntz_literal

# Kinds of items. LINE stands for all lines of a client.
LINE, PRODUCT, RECEIPT, STORE, DAY = range(5)
ALL_KINDS = (PRODUCT, RECEIPT, STORE, DAY)
# A client with more lines than this is spread over many tasks.
CLIENT_LINES = 1_000_000
# Lines that a task sums up in memory.
TASK_LINES = 500_000
SUMS = ("spent", "qty", "pts_in", "pts_out", "iss", "red")
LEDGER_SCHEMA = ("client_id string, kind int, item string, slot int, n bigint, " + ", ".join(f"{s} bigint" for s in SUMS)
                 + ", first_ts timestamp_ntz, last_ts timestamp_ntz")


def _millionths(c: str) -> Column:
    """A number as a count of millionths; null and NaN count 0, a value too large to hold is an error."""
    value = F.col(c).cast("double")
    return F.when(value.isNull() | F.isnan(value), 0).otherwise(F.rint(value * 1e6).cast("long"))


def window_start(T: dt.datetime, days: int) -> dt.datetime:
    """Lines after this instant are at most ``days`` whole days older than ``T``."""
    return T - dt.timedelta(days=days + 1)


def _recent(T: dt.datetime | str, days: int) -> Column:
    """Whether a row's last time is in the window before ``T``, an instant or the column that holds it."""
    start = F.col(T) - F.lit(dt.timedelta(days=days + 1)) if isinstance(T, str) else ntz_literal(window_start(T, days))
    return F.col("last_ts") > start


def _last_mark(ts: str, dates: Sequence[dt.datetime], windows: Sequence[int]) -> Column:
    """The last date or first instant of a look-back window that a time has reached; the earliest time there is, if none."""
    marks = {*dates, *[window_start(T, w) + dt.timedelta(microseconds=1) for T in dates for w in windows]}
    reached = F
    for mark in sorted(marks, reverse=True):
        reached = reached.when(F.col(ts) >= ntz_literal(mark), ntz_literal(mark))
    return reached.otherwise(F.lit("0001-01-01").cast("timestamp_ntz"))


def per_client(lines: DataFrame, kinds: Sequence[int], work: Callable[[DataFrame, Sequence], DataFrame],
               item_col: str = "transaction_id") -> DataFrame:
    """Results of ``work(lines, deal)`` for all clients; `line_items` deals lines out by ``deal``, so that those of a client meet in one task.

    Clients with more than about `CLIENT_LINES` lines, which a sketch of the client ids finds, are worked on apart and dealt
    out by ``item_col`` too. Lines stay where they are if no receipts are among ``kinds``: their sums are few where the file is read.
    """
    if RECEIPT not in kinds:
        return work(lines, [])
    n, often = lines.where(F.col("client_id").isNotNull()).agg(F.count(F.lit(1)), F.expr("approx_top_k(client_id, 1000, 16384)")).first()
    # So many clients at most are above the limit; the sketch is off by less than a thousandth of all lines.
    large = [c["item"] for c in often or [] if c["count"] > max(CLIENT_LINES, n // 1000)]
    default = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = [n // TASK_LINES] if n // TASK_LINES > default else []
    if not large:
        return work(lines, [*tasks, "client_id"])
    apart = F.col("client_id").isin(large)
    return work(lines.where(~apart), [*tasks, "client_id"]).unionByName(work(lines.where(apart), [*tasks, "client_id", item_col]))


def line_items(lines: DataFrame, dates: Sequence[dt.datetime], windows: Sequence[int], kinds: Sequence[int] = ALL_KINDS,
               ts_col: str = "transaction_datetime", deal: Sequence[str | int] = ()) -> DataFrame:
    """One row for each line and kind of item, in the ledger's columns.

    A line is counted in its row of the first kind only, and summed in its receipt's row: there are fewer receipts than
    products, so fewer rows carry sums. Only these rows carry the line's time; the others tell no more than which of ``dates``
    and their look-back windows it has reached, as equal times shuffle well. Lines without a card are left out.

    Lines are dealt out by the columns in ``deal`` before each becomes several rows. So rows of the same item meet early, and what a
    task adds up fits its memory however large the files are; the lines of a receipt are much alike and take little room in a shuffle.
    """
    items = {LINE: F.lit(None).cast("string"), PRODUCT: F.col("product_id"), RECEIPT: F.col("transaction_id"), STORE: F.col("store_id"),
             DAY: F.to_date("last_ts").cast("string")}
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), items[k].alias("item")) for k in kinds])
    amounts = {"spent": ["purchase_sum"], "qty": ["product_quantity"], "pts_in": ["regular_points_received", "express_points_received"],
               "pts_out": ["regular_points_spent", "express_points_spent"], "iss": ["trn_sum_from_iss"], "red": ["trn_sum_from_red"]}
    sums = [sum((_millionths(c) for c in parts[1:]), _millionths(parts[0])).alias(s) for s, parts in amounts.items()]
    ids = {PRODUCT: "product_id", RECEIPT: "transaction_id", STORE: "store_id"}
    rows = lines.where(F.col("client_id").isNotNull()).select("client_id", *[c for k, c in ids.items() if k in kinds], F.col(ts_col).alias("last_ts"), *sums)
    if deal:
        rows = rows.repartition(*deal)
    rows = rows.select("client_id", "last_ts", *SUMS, F.inline(pairs))
    counted = F.when(F.col("kind") == kinds[0], F.lit(1).cast("long")).alias("n")
    summed = F.col("kind") == (RECEIPT if RECEIPT in kinds else kinds[0])
    return rows.select("client_id", "kind", "item", counted, *[F.when(summed, F.col(s)).alias(s) for s in SUMS],
                       F.when(summed, F.col("last_ts")).alias("first_ts"), F.when(summed, F.col("last_ts")).otherwise(_last_mark("last_ts", dates, windows)).alias("last_ts"))


def _added() -> list[Column]:
    return [*[F.sum(c).alias(c) for c in ("n", *SUMS)], F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]


def ledger(lines: DataFrame, dates: Sequence[dt.datetime], windows: Sequence[int], kinds: Sequence[int] = ALL_KINDS,
           ts_col: str = "transaction_datetime", deal: Sequence[str | int] = ()) -> DataFrame:
    """Sums of all lines before the last of ``dates``, by client, item and slot.

    A slot is a stretch of time between two instants that matter: a date, or the
    start of one of its look-back windows. So the lines of a ledger row are either all
    before a date or all after it, and all inside a window or all outside.
    """
    slot = sum((F.col("last_ts") >= ntz_literal(T)).cast("int") for T in dates)
    for start in {window_start(T, w) for T in dates for w in windows}:
        slot = slot + (F.col("last_ts") > ntz_literal(start)).cast("int")
    rows = line_items(lines.where(F.col(ts_col) < ntz_literal(max(dates))), dates, windows, kinds, ts_col, deal)
    return rows.groupBy("client_id", "kind", "item", slot.alias("slot")).agg(*_added())


def merge_ledgers(rows: DataFrame) -> DataFrame:
    """Ledger rows of several parts of a log as the ledger of the whole."""
    return rows.groupBy("client_id", "kind", "item", "slot").agg(*_added())


def before_each(rows: DataFrame, dates: Sequence[dt.datetime], date_col: str) -> DataFrame:
    """Each ledger row once for every date after it, with the date as ``date_col``."""
    later = F.filter(F.array(*map(ntz_literal, dates)), lambda date: date > F.col("last_ts"))
    return rows.select("*", F.explode(later).alias(date_col))


def item_totals(rows: DataFrame, T: dt.datetime | str, windows: Sequence[int]) -> DataFrame:
    """Sums before ``T`` by client and item, from single lines or ledger rows, with the spend in each window.

    ``T`` may name the date column of `before_each`; then there are sums for each date.
    """
    recent = [F.sum(F.when(_recent(T, w), F.col("spent"))).alias(f"spent_{w}") for w in windows]
    dated = [T] if isinstance(T, str) else []
    rows = rows if dated else rows.where(F.col("last_ts") < ntz_literal(T))
    return rows.groupBy("client_id", "kind", "item", *dated).agg(*_added(), *recent)


def client_totals(items: DataFrame, T: dt.datetime | str, windows: Sequence[int], catalog: DataFrame | None = None) -> DataFrame:
    """One row per client, and date if ``T`` names a column: lines, sums, first and last time, exact distinct counts, all of them also per window.

    ``catalog`` (product_id, level_1, is_own_trademark, is_alcohol, one row for each product) is joined to the products a
    client bought rather than to lines, and adds the lines of own brands, of alcohol and of the top category.
    """
    def distinct(kind: int, *more: Column) -> Column:
        found = (F.col("kind") == kind) & F.col("item").isNotNull()
        for condition in more:
            found = found & condition
        return F.count_if(found)

    counts = {"transaction_cnt": distinct(RECEIPT), "unique_product_cnt": distinct(PRODUCT), "unique_store_cnt": distinct(STORE),
              "active_days": distinct(DAY)}
    for w in windows:
        recent = _recent(T, w)
        counts |= {f"trx_last_{w}d": distinct(RECEIPT, recent), f"unique_products_last_{w}d": distinct(PRODUCT, recent)}
    # A client's total may not fit 64 bits, so the last sum is a decimal.
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    sums = {c: total(c) if catalog is None else F.sum(c) for c in (*SUMS, *[f"spent_{w}" for w in windows])}
    lines = {"rows_cnt": F.sum("n"), "own_lines": F.lit(0), "alcohol_lines": F.lit(0), "top_category_lines": F.lit(None).cast("long")}
    times = {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts")}
    client = ["client_id", T] if isinstance(T, str) else ["client_id"]
    keys = [*client]
    if catalog is not None:
        # The kind is part of the key, so items that are no products find no partner and stay spread over all tasks.
        items = items.join(catalog.withColumnRenamed("product_id", "item").withColumn("kind", F.lit(PRODUCT)), ["kind", "item"], "left")
        lines |= {"own_lines": F.sum(F.col("n") * F.coalesce("is_own_trademark", F.lit(0))), "alcohol_lines": F.sum(F.col("n") * F.coalesce("is_alcohol", F.lit(0)))}
        del lines["top_category_lines"]
        keys.append("level_1")
    out = items.groupBy(*keys).agg(*[c.alias(n) for n, c in (counts | sums | lines | times).items()])
    if catalog is not None:
        top = F.max(F.when(F.col("level_1").isNotNull(), F.col("rows_cnt"))).alias("top_category_lines")
        added = [F.sum(c).alias(c) for c in [*counts, "rows_cnt", "own_lines", "alcohol_lines"]]
        out = out.groupBy(*client).agg(*added, *[total(c).alias(c) for c in sums], top, F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    money = lambda c: (F.coalesce(F.col(c), F.lit(0)) * F.expr("0.000001BD")).cast("double")
    names = dict(zip(SUMS, ("total_spent", "total_quantity", "total_points_received", "total_points_spent", "total_trn_sum_from_iss", "total_trn_sum_from_red")))
    names |= {f"spent_{w}": f"spent_last_{w}d" for w in windows}
    return out.select(*client, "rows_cnt", *[money(c).alias(n) for c, n in names.items()], *counts, "own_lines", "alcohol_lines",
                      "top_category_lines", "first_ts", "last_ts")
