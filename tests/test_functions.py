import datetime as dt

from pyspark.sql import functions as F

from liftwright.functions import parse_iso_timestamp, round_half_even, safe_divide, safe_log1p, whole_days


def test_parse_accepts_only_iso_text(spark):
    # Date texts made up for the test, dirty in the ways a card table is.
    texts = ["2023-05-03 07:28:35", " 2023-05-03 ", "2023-05-03T01:02:03", "", "unknown", "NaT",
             "0000-00-00 00:00:00", "30/06/2023 12:00", "2023-13-45 10:00:00", "2023-02-30", None, "x" * 2300]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got[:3] == [dt.datetime(2023, 5, 3, 7, 28, 35), dt.datetime(2023, 5, 3), dt.datetime(2023, 5, 3, 1, 2, 3)]
    assert got[3:] == [None] * (len(texts) - 3)


def test_whole_days_floors(spark):
    t = dt.datetime(2019, 3, 16)
    rows = [(t, dt.datetime(2019, 3, 15, 23)), (t, dt.datetime(2019, 3, 16, 1)), (t, dt.datetime(2019, 3, 8, 0, 0, 1)),
            (t, dt.datetime(2019, 3, 8)), (t, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1, 7, 8, None]


def test_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (12.345,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x") * 100, 2)).collect()]
    assert got[0] == 12.5 and got[3] is None


def test_safe_division_and_log(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 4.0), (-1.0, 1.0), (None, 1.0)], "a double, b double")
    got = df.select(safe_divide("a", "b").alias("q"), safe_log1p("a").alias("l")).collect()
    assert got[0]["q"] is None and got[1]["q"] == 0.25
    assert got[2]["l"] is None and got[3]["l"] is None


def test_whole_days_matches_python_floor(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    moments = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))
    pairs = []

    @settings(max_examples=300, deadline=None)
    @given(moments, moments)
    def collect(a, b):
        pairs.append((a.replace(microsecond=0), b.replace(microsecond=0)))

    collect()
    df = spark.createDataFrame(
        [(a.isoformat(sep=" "), b.isoformat(sep=" ")) for a, b in pairs], "a string, b string"
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    want = [(a - b) // dt.timedelta(days=1) for a, b in pairs]
    assert got == want
