"""Streaming jobs: purchase features kept current as purchase-log files arrive.

The registered jobs stream the ``purchase_lines`` Parquet file(s) of the data
folder with an available-now trigger, checkpointing to a new run folder under
the shared checkpoint folder, and return what follows from all lines read. A long-running
deployment calls :func:`stream_purchase_features` with its own folders and a
processing-time trigger instead, and reads with :func:`purchase_features_snapshot` at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftwright.operators import features as fe
from liftwright.operators.ledger import ALL_KINDS, LINE, PRODUCT, RECEIPT, client_totals, item_totals, per_client
from liftwright.session import new_run_dir
from liftwright.sources import read_table
from liftwright.streaming import purchases as sp

# Matches the log as one Parquet file or as a folder of them.
PURCHASE_FILES = "purchase_lines*.parquet"


def _start(spark: SparkSession, lines_folder: str, members: DataFrame, output_dir: str, checkpoint_dir: str, windows: Sequence[int],
           kinds: Sequence[int], file_glob: str | None, max_files_per_trigger: int | None, **trigger) -> StreamingQuery:
    lines = sp.purchase_line_stream(spark, lines_folder, file_glob, max_files_per_trigger)
    return sp.run_ledger(lines, [fe.campaign_instant(members)], windows, output_dir, checkpoint_dir, kinds, **trigger)


def _clients(spark: SparkSession, output_dir: str, members: DataFrame, windows: Sequence[int], catalog: DataFrame | None = None,
             kinds: Sequence[int] = ALL_KINDS) -> DataFrame:
    T = fe.campaign_instant(members)

    def totals(rows: DataFrame, deal: Sequence) -> DataFrame:
        return client_totals(item_totals(rows.repartition(*deal) if deal else rows, T, windows), T, windows, catalog)

    return per_client(sp.read_ledger(spark, output_dir), kinds, totals, item_col="item")


def stream_purchase_totals(spark: SparkSession, lines_folder: str, members: DataFrame, output_dir: str, checkpoint_dir: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Start the per-client totals stream; returns the running query."""
    return _start(spark, lines_folder, members, output_dir, checkpoint_dir, (), (LINE,), file_glob, max_files_per_trigger, **trigger)


def purchase_totals_snapshot(spark: SparkSession, output_dir: str, members: DataFrame) -> DataFrame:
    """Totals per client over all lines that a totals stream has read."""
    return _clients(spark, output_dir, members, (), kinds=(LINE,)).select("client_id", *fe.TOTAL_COLUMNS)


def stream_recent_windows(spark: SparkSession, lines_folder: str, members: DataFrame, output_dir: str, checkpoint_dir: str,
                          windows: Sequence[int] = fe.DEFAULT_WINDOWS, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Start the stream behind the windowed spend, receipt and product counts."""
    return _start(spark, lines_folder, members, output_dir, checkpoint_dir, windows, (PRODUCT, RECEIPT), file_glob, max_files_per_trigger, **trigger)


def recent_windows_snapshot(spark: SparkSession, output_dir: str, members: DataFrame, windows: Sequence[int] = fe.DEFAULT_WINDOWS) -> DataFrame:
    """Window features over all lines that a windows stream has read."""
    return _clients(spark, output_dir, members, windows).select("client_id", *fe.window_columns(windows))


def stream_purchase_features(spark: SparkSession, lines_folder: str, members: DataFrame, output_dir: str, checkpoint_dir: str,
                             windows: Sequence[int] = fe.DEFAULT_WINDOWS, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Start the stream behind the full purchase profile.

    By default the stream processes the files present and stops; with
    ``available_now=False`` it keeps running on a ``processing_time`` trigger (one minute by default) until stopped.
    """
    return _start(spark, lines_folder, members, output_dir, checkpoint_dir, windows, ALL_KINDS, file_glob, max_files_per_trigger, **trigger)


def purchase_features_snapshot(spark: SparkSession, output_dir: str, members: DataFrame, products: DataFrame,
                               windows: Sequence[int] = fe.DEFAULT_WINDOWS) -> DataFrame:
    """The full profile over all lines that a features stream has read; segment flags over all clients seen so far."""
    base = _clients(spark, output_dir, members, windows, fe.catalog_side(products))
    return fe.finish_profile(base, fe.campaign_instant(members), windows, require_history=False)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/ledger", f"{run}/checkpoint"


def purchase_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client totals kept by a stream over the purchase-log files."""
    out, ckpt = _folders(spark, "totals-stream")
    members = read_table(spark, data_dir, "members")
    stream_purchase_totals(spark, f"{data_dir}/{PURCHASE_FILES}", members, out, ckpt).awaitTermination()
    return purchase_totals_snapshot(spark, out, members)


def recent_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window features kept by a stream over the purchase-log files."""
    out, ckpt = _folders(spark, "windows-stream")
    members = read_table(spark, data_dir, "members")
    stream_recent_windows(spark, f"{data_dir}/{PURCHASE_FILES}", members, out, ckpt).awaitTermination()
    return recent_windows_snapshot(spark, out, members)


def purchase_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full purchase profile kept by a stream over the purchase-log files."""
    out, ckpt = _folders(spark, "features-stream")
    members = read_table(spark, data_dir, "members")
    stream_purchase_features(spark, f"{data_dir}/{PURCHASE_FILES}", members, out, ckpt).awaitTermination()
    return purchase_features_snapshot(spark, out, members, read_table(spark, data_dir, "product_catalog"))
