"""Categorizer label, input and feature tables against reference SQL, and split laws."""

import os
from collections import Counter

import pytest

from fintally.operators import categorizer_sql
from fintally.plans import categorizer_reports as q
from fintally.plans.statement_reports import resolve_statement_roles
from fintally.sources.tables import read_table
from tests.support import assert_same_rows, duck

CASES = [
    (q.training_labels, categorizer_sql.TRAINING_LABELS),
    (q.categorizer_inputs, categorizer_sql.CATEGORIZER_INPUTS),
    (q.standardize_amounts, categorizer_sql.STANDARDIZED_AMOUNTS),
    (q.one_hot_features, categorizer_sql.ONE_HOT_POSITIONS),
    (q.keyword_label_report, categorizer_sql.KEYWORD_LABEL_REPORT),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("query", [q.training_labels, q.categorizer_inputs])
def test_files_without_descriptions_get_a_fallback_text(spark, data_root, tmp_path, query):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path)
    roles = resolve_statement_roles(spark, source).filter("description_field IS NULL").select("upload_id")
    for name in ("statement_uploads", "statement_lines"):
        table = read_table(spark, source, name).join(roles, "upload_id", "left_semi")
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    result = query(spark, folder)
    assert {r.text for r in result.select("text").distinct().collect()} == {"transaction"}


def test_split_is_stratified_and_reproducible(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = q.stratified_split(spark, folder)
    rows = first.collect()
    per_label = Counter(r.label for r in rows)
    tested = Counter(r.label for r in rows if r.split == "test")
    for label, n in per_label.items():
        assert abs(tested[label] - round(0.2 * n)) <= 1
        assert n - tested[label] >= 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r.line_id, r.split) for r in q.stratified_split(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == {(r.line_id, r.split) for r in rows}
