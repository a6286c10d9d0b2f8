"""Which saved category models may be loaded for a folder of tables."""

import os

from fintally.plans import categorizer_reports as model


def test_models_belong_to_tables_and_settings(spark, tmp_path):
    folder = str(tmp_path)

    def write(first):
        for name in ("statement_lines", "statement_uploads"):
            spark.range(first, first + 5).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    write(0)
    before = model.data_fingerprint(spark, folder)
    assert before == model.data_fingerprint(spark, folder)
    assert before != model.data_fingerprint(spark, folder, trees=20)
    write(1000)
    assert before != model.data_fingerprint(spark, folder)


def test_unfinished_models_are_not_listed(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("statement_lines", "statement_uploads"):
        spark.range(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert model.saved_model_paths(spark, folder) == []
    path = model.new_model_path(spark, folder)
    spark.range(1).write.parquet(os.path.join(path, "metadata"))
    assert model.saved_model_paths(spark, folder) == []
