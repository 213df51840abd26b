import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from gmvkit.operators.sequence import consecutive_pairs, time_segment


def _brute_force(rows):
    w = Window.partitionBy("k").orderBy("ts", "v")
    return (rows.select("k", F.lag("v").over(w).alias("prev_v"), "v",
                        F.row_number().over(w).alias("n"))
            .where("n > 1").drop("n"))


def _pairs(df):
    return sorted(((r["k"], r["prev_v"], r["v"]) for r in df.collect()),
                  key=lambda t: tuple("" if x is None else str(x) for x in t))


def test_pairs_match_a_per_key_window_across_segments(spark):
    start = dt.datetime(2023, 1, 1)
    # made-up versions: key 1 is hot (300 versions over many minutes), key 2 has
    # two versions in one minute, key 3 one version; null values and equal
    # timestamps with different values included
    rows = [(1, start + dt.timedelta(seconds=17 * i), f"s{i % 4}") for i in range(300)]
    rows += [(1, start + dt.timedelta(seconds=17 * 5), None),
             (2, start, "a"), (2, start + dt.timedelta(seconds=5), None),
             (3, start, "only")]
    df = spark.createDataFrame(rows, "k int, ts timestamp, v string")
    got = consecutive_pairs(df, ["k"], "ts", ["v"], segment=time_segment("ts", 60))
    assert _pairs(got) == _pairs(_brute_force(df))
    # 301 versions of key 1 give 300 pairs, key 2 gives one, key 3 none
    assert len(_pairs(got)) == 301


def test_default_hour_segments(spark):
    start = dt.datetime(2023, 1, 1, 23, 59, 59)
    rows = [(7, start, "APROVADA"), (7, start + dt.timedelta(seconds=2), "REEMBOLSADA"),
            (7, start + dt.timedelta(days=3), "APROVADA")]
    df = spark.createDataFrame(rows, "k int, ts timestamp, v string")
    assert _pairs(consecutive_pairs(df, ["k"], "ts", ["v"])) == [
        (7, "APROVADA", "REEMBOLSADA"), (7, "REEMBOLSADA", "APROVADA")]
