"""Sums of a purchase log kept current while lines stream in.

The dates and look-back windows of interest are fixed before the stream
starts, so each batch of lines can be summed on its own into ledger rows (see
:mod:`liftwright.operators.ledger`) and written as a new part. A batch
touches only the clients and items in it. Readers add up all parts, so
late lines count and results are those of a single scan over all lines read so far.

So that parts stay few, two neighbours of equal size are merged into one:
each row is rewritten only a logarithmic number of times. A part is named for the
first and last batch it covers and counts once it is complete, so a replayed
batch or a merge that was cut short changes nothing. The checkpoint folder
records which files are done. Merged parts are never deleted here, as readers may still use them; `outdated_parts` lists them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftwright.functions import ntz_literal
from liftwright.operators.ledger import ALL_KINDS, LEDGER_SCHEMA, ledger, merge_ledgers, per_client
from liftwright.sources.schemas import PURCHASE_LINES


def purchase_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines as a stream of the Parquet files arriving in ``folder``.

    The schema is declared, so no file is sampled to infer it.
    """
    reader = spark.readStream.schema(PURCHASE_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _complete_parts(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """First and last batch of every complete part."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/part-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [tuple(map(int, s.getPath().getParent().getName().split("-")[1:])) for s in found]


def _path(folder: str, part: tuple[int, int]) -> str:
    return f"{folder.rstrip('/')}/part-{part[0]:012d}-{part[1]:012d}"


def current_parts(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """The fewest complete parts that cover every batch once, in order."""
    chosen: list[tuple[int, int]] = []
    for first, last in sorted(_complete_parts(spark, folder), key=lambda p: (p[0], -p[1])):
        if not chosen or first > chosen[-1][1]:
            chosen.append((first, last))
    return chosen


def outdated_parts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of parts that a merged part has replaced; they can go when no reader uses them any more."""
    current = current_parts(spark, folder)
    return [_path(folder, p) for p in sorted(_complete_parts(spark, folder)) if p not in current]


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of all batches written so far; a key may occur once in each part."""
    parts = current_parts(spark, folder)
    if not parts:
        raise FileNotFoundError(f"no batch has been written to {folder} yet")
    return spark.read.schema(LEDGER_SCHEMA).parquet(*[_path(folder, p) for p in parts])


def run_ledger(lines: DataFrame, dates: Sequence[dt.datetime], windows: Sequence[int], output_dir: str, checkpoint_dir: str,
               kinds: Sequence[int] = ALL_KINDS, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that sums each batch of lines into a part of ``output_dir``; returns the running query.

    With ``available_now`` the query processes what is there and stops; else it
    runs on a ``processing_time`` trigger until stopped. A restart must name the same dates, windows and kinds.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not any(first <= batch_id <= last for first, last in _complete_parts(spark, output_dir)):
            before = batch.where(F.col("transaction_datetime") < ntz_literal(max(dates)))
            sums = per_client(before, kinds, lambda lines, deal: ledger(lines, dates, windows, kinds, deal=deal))
            sums.write.mode("overwrite").parquet(_path(output_dir, (batch_id, batch_id)))
        parts = current_parts(spark, output_dir)
        while len(parts) > 1 and parts[-1][1] - parts[-1][0] == parts[-2][1] - parts[-2][0]:
            old = parts[-2:]
            merged = (old[0][0], old[1][1])
            rows = spark.read.schema(LEDGER_SCHEMA).parquet(*[_path(output_dir, p) for p in old])
            merge_ledgers(rows).write.mode("overwrite").parquet(_path(output_dir, merged))
            parts[-2:] = [merged]

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    return writer.trigger(**trigger).start()
