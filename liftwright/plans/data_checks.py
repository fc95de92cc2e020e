"""Jobs on receipts and keys of the raw tables: checks before features are built, repair of the log, campaign revenue."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwright.functions import as_exact, exact_sum, ntz_literal
from liftwright.operators.features import campaign_instant
from liftwright.plans.features_sql import CAMPAIGN_DATE_SQL
from liftwright.session import new_run_dir
from liftwright.sources import read_table, write_parquet

KEY_PAIRS = (
    ("campaign_train", "members", "client_id"),
    ("campaign_test", "members", "client_id"),
    ("purchase_lines", "members", "client_id"),
    ("purchase_lines", "product_catalog", "product_id"),
    ("campaign_train", "campaign_test", "client_id"),
)


def key_check(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row: how the rows of ``left`` find partners in ``right`` by exact ``key``.

    Both sides are counted per key before they meet, so a key that holds a large
    share of the rows is one row in the join.
    """
    own = left.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    other = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    lost = F.col(key).isNotNull() & F.col("m").isNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return own.join(other, key, "full").agg(
        total("n").alias("left_rows"), total(F.when(F.col(key).isNull(), F.col("n"))).alias("null_keys"),
        total(F.when(F.col("m").isNotNull(), F.col("n"))).alias("matched_rows"), total(F.when(lost, F.col("n"))).alias("unmatched_rows"),
        total(lost.cast("int")).alias("unmatched_keys"), total((F.col("m") > 1).cast("int")).alias("repeated_right_keys"))


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unmatched and repeated keys of every join between the raw tables."""
    parts = [
        key_check(read_table(spark, data_dir, a), read_table(spark, data_dir, b), key).select(
            F.lit(a).alias("left_table"), F.lit(b).alias("right_table"), F.lit(key).alias("key_column"), "*")
        for a, b, key in KEY_PAIRS
    ]
    return reduce(DataFrame.union, parts)


def receipt_totals(lines: DataFrame) -> DataFrame:
    """One row per receipt: its stated total, the sum of its lines and the gap between them.

    Lines are dealt out by receipt once; repeated lines and receipt sums are both counted there.
    """
    rows = lines.repartition("transaction_id").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    paid = F.coalesce(as_exact("trn_sum_from_iss"), F.lit(0)) + F.coalesce(as_exact("trn_sum_from_red"), F.lit(0))
    sums = rows.groupBy("transaction_id").agg(
        F.max("client_id").alias("client_id"), F.max("transaction_datetime").alias("transaction_datetime"), F.max("store_id").alias("store_id"),
        F.max("purchase_sum").alias("receipt_total"), F.sum("_n").alias("line_count"), F.sum(F.col("_n") - 1).alias("repeated_lines"),
        F.sum(paid * F.col("_n")).alias("_total"))
    gap = F.col("_total") - as_exact("receipt_total")
    return sums.select(*sums.columns[:-1], F.round("_total", 2).cast("double").alias("line_total"), F.round(gap, 2).cast("double").alias("gap"))


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of the whole purchase log, with the difference between their lines and their total."""
    return receipt_totals(read_table(spark, data_dir, "purchase_lines"))


def _cents(value: Column) -> Column:
    return F.round(value * 100).cast("long")


def _paid() -> Column:
    """What was paid for a line, in cents."""
    return _cents(as_exact("trn_sum_from_iss") + as_exact("trn_sum_from_red"))


def open_receipts(lines: DataFrame) -> DataFrame:
    """Receipts whose lines don't add up to their total, with the gap."""
    sums = lines.groupBy("transaction_id").agg((F.sum(_paid()) - _cents(as_exact(F.max("purchase_sum")))).alias("_gap"))
    return sums.where("_gap != 0").select("transaction_id", (F.col("_gap") / 100).alias("gap"))


def repair_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The purchase log without lines that were sent twice, and the receipts where that can't be decided.

    Equal lines are either a product scanned twice or one line sent twice; the receipt's total
    tells which. A receipt keeps all its lines if they add up to the total, and
    one of each if that adds up. Otherwise, if dropping copies of exactly one line closes the gap, these go; if
    not, all stay and the receipt is returned with its gap. Amounts are compared in whole cents. No line vanishes altogether.

    Lines are dealt out by receipt once, and all sums are taken there. Whatever could be decided adds up
    afterwards, so the undecided receipts are the open ones of the repaired log.
    """
    receipt = Window.partitionBy("transaction_id")
    amount, copies, gap = F.col("_amount"), F.col("_copies"), F.col("_gap")
    rows = lines.repartition("transaction_id").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")).select("*", _paid().alias("_amount"))
    total = _cents(as_exact(F.max("purchase_sum").over(receipt)))
    rows = rows.select("*", (F.sum(amount * copies).over(receipt) - total).alias("_gap"), (F.sum(amount).over(receipt) == total).alias("_once"))
    sent = F.try_divide(gap, amount)  # copies of this line that would explain the gap
    explains = (gap != 0) & ~F.col("_once") & (sent == F.floor(sent)) & sent.between(1, copies - 1)
    rows = rows.select("*", F.when(explains, sent.cast("long")).alias("_sent"))
    rows = rows.select("*", (F.count("_sent").over(receipt) == 1).alias("_one"))
    kept = F.when((gap != 0) & F.col("_once"), 1).when(F.col("_one"), copies - F.coalesce("_sent", F.lit(0))).otherwise(copies)
    repaired = rows.select(*lines.columns, F.explode(F.sequence(F.lit(1).cast("long"), kept.cast("long"))).alias("_copy")).drop("_copy")
    return repaired, open_receipts(repaired)


def purchase_log_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the repaired purchase log to ``output/purchase_lines`` and return it; unresolved receipts go to ``output/unresolved``.

    What is there is replaced; without ``output`` a new run folder is used.
    """
    run = output or new_run_dir(spark, "repaired-log")
    repaired, _ = repair_lines(read_table(spark, data_dir, "purchase_lines"))
    written = spark.read.parquet(write_parquet(repaired, f"{run}/purchase_lines"))
    write_parquet(open_receipts(written), f"{run}/unresolved")
    return written


def revenue_effect(lines: DataFrame, train: DataFrame, T: dt.datetime) -> DataFrame:
    """Mean spend per treated and control client on receipts from ``T`` on, and the difference with its 95% interval.

    A receipt's total counts once, however many lines repeat it; clients without a receipt count with 0.
    """
    receipts = lines.groupBy("transaction_id").agg(
        F.max("client_id").alias("client_id"), F.max("transaction_datetime").alias("time"), F.max("purchase_sum").alias("total"))
    spend = receipts.where(F.col("time") >= ntz_literal(T)).groupBy("client_id").agg(exact_sum("total").cast("double").alias("spend"))
    clients = train.join(spend, "client_id", "left").select(F.col("treatment_flg").alias("t"), F.col("spend").isNotNull().alias("bought"), F.coalesce("spend", F.lit(0.0)).alias("spend"))
    arms = [(1, "treated"), (0, "control")]
    each = {"clients": lambda t: F.count_if(t), "buyers": lambda t: F.count_if(t & F.col("bought")),
            "spend": lambda t: F.avg(F.when(t, F.col("spend"))), "variance": lambda t: F.var_samp(F.when(t, F.col("spend")))}
    row = clients.agg(*[of(F.col("t") == arm).alias(f"{name}_{what}") for what, of in each.items() for arm, name in arms])
    extra = F.col("treated_spend") - F.col("control_spend")
    margin = F.when(F.least("treated_clients", "control_clients") >= 2, 1.96 * F.sqrt(
        F.try_divide("treated_variance", "treated_clients") + F.try_divide("control_variance", "control_clients")))
    return row.select(*[f"{name}_{what}" for what in ("clients", "buyers", "spend") for _, name in arms], extra.alias("extra_spend"),
                      (extra - margin).alias("lower"), (extra + margin).alias("upper"))


def campaign_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the campaign earned: `revenue_effect` over the training clients since the campaign date."""
    T = campaign_instant(read_table(spark, data_dir, "members"))
    return revenue_effect(read_table(spark, data_dir, "purchase_lines"), read_table(spark, data_dir, "campaign_train"), T)


JOIN_KEY_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS left_table, '{b}' AS right_table, '{key}' AS key_column, count(*) AS left_rows,
       count(*) FILTER ({key} IS NULL) AS null_keys, count(*) FILTER ({key} IN (SELECT {key} FROM {b})) AS matched_rows,
       count(*) FILTER ({key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {b} r WHERE r.{key} = l.{key})) AS unmatched_rows,
       count(DISTINCT {key}) FILTER (NOT EXISTS (SELECT 1 FROM {b} r WHERE r.{key} = l.{key})) AS unmatched_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {b} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_right_keys
FROM {a} l""" for a, b, key in KEY_PAIRS)

RECEIPT_SQL = """
WITH sums AS (
  SELECT transaction_id, max(client_id) AS client_id, max(transaction_datetime) AS transaction_datetime, max(store_id) AS store_id,
         max(purchase_sum) AS receipt_total, count(*) AS line_count,
         sum(coalesce(trn_sum_from_iss, 0)::DECIMAL(22, 6) + coalesce(trn_sum_from_red, 0)::DECIMAL(22, 6)) AS total
  FROM purchase_lines GROUP BY 1),
kinds AS (SELECT transaction_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY 1)
SELECT sums.transaction_id, client_id, transaction_datetime, store_id, receipt_total, line_count, line_count - n AS repeated_lines,
       round(total, 2)::DOUBLE AS line_total, round(total - receipt_total::DECIMAL(22, 6), 2)::DOUBLE AS gap
FROM sums JOIN kinds ON sums.transaction_id IS NOT DISTINCT FROM kinds.transaction_id"""


# T, the campaign date, is taken from CAMPAIGN_DATE_SQL.
REVENUE_SQL = f"""
WITH receipts AS (
  SELECT max(client_id) AS client_id, max(transaction_datetime) AS time, max(purchase_sum) AS total FROM purchase_lines GROUP BY transaction_id),
spend AS (
  SELECT client_id, sum(coalesce(total, 0)::DECIMAL(22, 6))::DOUBLE AS spend FROM receipts
  WHERE time >= (SELECT campaign_date FROM ({CAMPAIGN_DATE_SQL})) GROUP BY 1),
clients AS (SELECT treatment_flg AS t, spend IS NOT NULL AS bought, coalesce(spend, 0) AS spend FROM campaign_train LEFT JOIN spend USING (client_id)),
arms AS (SELECT t, count(*) AS n, count(*) FILTER (bought) AS buyers, avg(spend) AS mean, var_samp(spend) AS s2 FROM clients GROUP BY 1)
SELECT a.n AS treated_clients, b.n AS control_clients, a.buyers AS treated_buyers, b.buyers AS control_buyers, a.mean AS treated_spend,
       b.mean AS control_spend, a.mean - b.mean AS extra_spend, a.mean - b.mean - 1.96 * sqrt(a.s2 / a.n + b.s2 / b.n) AS lower,
       a.mean - b.mean + 1.96 * sqrt(a.s2 / a.n + b.s2 / b.n) AS upper
FROM arms a, arms b WHERE a.t = 1 AND b.t = 0"""
