"""Sketch-based estimates checked against exact brute-force answers within their stated error."""

import math
import os
from collections import Counter, defaultdict

from fintally.plans import categorizer_reports, statement_reports as q


def test_estimates_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = q.labelled_lines(spark, folder).select(
        "account_id", "merchant", "keyword_category", "amount_abs").collect()

    merchants = defaultdict(set)
    for r in lines:
        if r.merchant:
            merchants[r.account_id].add(r.merchant)
    for r in q.approx_distinct_merchants(spark, folder).collect():
        exact = len(merchants[r.account_id])
        assert abs(r.distinct_merchants - exact) <= 0.05 * exact

    by_cat = defaultdict(list)
    for r in lines:
        by_cat[r.keyword_category].append(r.amount_abs)
    for r in q.approx_amount_quantiles(spark, folder).collect():
        values = sorted(by_cat[r.keyword_category])
        assert r.lines == len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values)

    counts = Counter(r.merchant for r in lines if r.merchant)
    total = sum(counts.values())
    top = {r.merchant: r.lines_estimate for r in q.approx_top_merchants(spark, folder).collect()}
    assert len(top) <= 100
    for m, c in counts.items():
        if c > 0.01 * total:
            assert m in top
    for m, est in top.items():
        assert abs(est - counts[m]) <= 0.001 * total
    worst_listed = min(counts[m] for m in top)
    best_unlisted = max([c for m, c in counts.items() if m not in top], default=0)
    assert best_unlisted - worst_listed <= 0.002 * total


def test_tfidf_rows_are_unit_length_without_stop_words(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = categorizer_reports.tfidf_description_features(spark, folder).collect()
    norms = defaultdict(float)
    terms = set()
    for r in rows:
        norms[r.line_id] += r.weight * r.weight
        terms.add(r.term)
    assert rows and all(abs(n - 1.0) < 1e-9 for n in norms.values())
    assert len(terms) <= 5000 and not {"the", "and", "of"} & terms


def test_budget_plan_scores_each_line_once(spark, monkeypatch):
    scored = spark.createDataFrame(
        [(1, 1, "2024-03-05", "-5.00", "expense", True, "food"), (1, 1, "2024-03-06", "-15.00", None, True, "rent")],
        "upload_id long, account_id long, day string, money string, direction string, has_direction_field boolean, category string")
    calls = spark.sparkContext.accumulator(0)

    def predicted(category):
        calls.add(1)
        return category

    from pyspark.sql import functions as F
    scored = scored.select("*", F.to_timestamp_ntz("day").alias("txn_ts"), F.col("money").cast("decimal(18,4)").alias("amount"),
                           F.udf(predicted)("category").alias("predicted_category"))
    accounts = spark.createDataFrame([(1, 1)], "account_id long, x int")
    targets = accounts.select("account_id", F.lit("ok").alias("status"), F.lit(10.0).alias("target_savings"),
                              F.lit(100.0).alias("spendable_budget"))
    monkeypatch.setattr(categorizer_reports, "scored_lines", lambda *_: scored)
    monkeypatch.setattr(categorizer_reports, "read_table", lambda *_: accounts)
    monkeypatch.setattr(categorizer_reports.budget, "budget_targets", lambda _: targets)
    plan = categorizer_reports.predicted_category_budget_plan(spark, "")
    assert {r.predicted_category: r.recommended_spend for r in plan.collect()} == {"food": 25.0, "rent": 75.0}
    assert calls.value == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_quality_keeps_no_table_of_lines(spark):
    import datetime as dt

    from fintally.operators import statements

    uploads = spark.createDataFrame([(1, 1, "Date,Description,Amount"), (2, 1, "Date,Description,Amount")],
                                    "upload_id long, account_id long, header_line string")
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Line 1 comes twice and is corrected twice, line 2 comes three times, line 3 once.
    received = [(1, first), (1, first), (1, later), (1, dt.datetime(2024, 1, 3)), (2, first), (2, first), (2, first), (3, later)]
    lines = spark.createDataFrame(
        [(line, 1, 1, line, at, "2024-01-01", "cafe", "-5") for line, at in received],
        "line_id long, upload_id long, account_id long, line_no int, received_at timestamp, field_1 string, field_2 string, field_3 string")
    quality = statements.line_quality(lines, uploads)
    counts = ("rows_delivered", "distinct_lines", "exact_repeats", "corrected_lines", "kept")
    assert {r.upload_id: tuple(r[c] for c in counts) for r in quality.collect()} == {1: (8, 3, 3, 1, 3), 2: (0, 0, 0, 0, 0)}
    assert not [row for row in _plan(quality).splitlines() if "HashAggregate" in row and "line_id" in row]
