"""Canonical merchants, worked by hand."""

from fintally.operators import spending


def test_most_frequent_spelling_wins_within_an_account(spark):
    merchants = [(1, "Uber"), (1, "Uber"), (1, "UBER"), (1, ""), (2, "Uber"), (2, "UBER"), (2, "Cafe")]
    rows = spending.merchant_variants(spark.createDataFrame(merchants, "account_id long, merchant string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "", "", 1, 1), (1, "UBER", "Uber", 1, 3), (1, "Uber", "Uber", 2, 3),
        (2, "Cafe", "Cafe", 1, 1), (2, "UBER", "UBER", 1, 2), (2, "Uber", "UBER", 1, 2)]
