"""Windows over ranges equal plain windows, including when one key holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fintally.operators.windows import in_ranges, row_numbers, running_sum


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # Made-up ledger: account 1 holds about 80% of the rows; days and amounts repeat.
        account = 1 if rng.random() < 0.8 else rng.randint(2, 6)
        rows.append((i, account, rng.randint(0, 40), rng.choice([None, 1.5, -2.25, 10.0, 0.0])))
    return rows


def test_running_sum_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, acct long, day int, v double").withColumn(
        "v", F.col("v").cast("decimal(18,4)"))
    got = running_sum(df, ["acct"], [F.col("day"), F.col("id")], F.col("v"), "run")
    w = Window.partitionBy("acct").orderBy("day", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())


def test_row_number_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(4), "id long, acct long, day int, v double")
    order = [F.col("v").asc_nulls_last(), F.col("id")]
    got = row_numbers(df, ["acct"], order, "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("acct").orderBy(*order)))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_one_busy_hour_spreads_over_all_tasks(spark):
    """Made-up ledger: one account with all its lines in the same second, and lines without an account."""
    df = spark.range(8000).select("id", F.when(F.col("id") % 50 > 0, 7).alias("acct"), F.lit("2024-03-05 10:00:00").cast("timestamp").alias("ts"),
                                  (F.col("id") % 11).cast("decimal(18,2)").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = in_ranges(df, ["acct"], [F.col("ts"), F.col("id")]).groupBy("_range").count().collect()
        got = running_sum(df, ["acct"], [F.col("ts"), F.col("id")], F.col("v"), "run")
        want = df.withColumn("run", F.sum("v").over(Window.partitionBy("acct").orderBy("ts", "id")))
        assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranges) == 4 and max(r["count"] for r in ranges) < 3000
