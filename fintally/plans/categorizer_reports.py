"""Category-model queries over a folder of tables (statement_lines, statement_uploads).

Training, scoring and the feature tables share one labelled input. A model
trained by ``train_categorizer`` is saved under the session's checkpoint
folder unless a path is given, and later scoring queries load it.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.operators import budget, categorizer, spending, statements
from fintally.plans.statement_reports import labelled_lines
from fintally.sources.csv import write_csv
from fintally.sources.tables import ACCOUNTS, STATEMENT_LINES, STATEMENT_UPLOADS, read_table
from fintally.session import checkpoint_root, ensure_checkpoint_dir, reliable_checkpoint

log = logging.getLogger(__name__)

# Bumped whenever the model's stages change, so older saved models are not reused.
MODEL_FORMAT = "5"
FINISHED = "finished"
# Files looked at to learn whether lines have descriptions at all.
PROBED_FILES = 20


def data_fingerprint(spark: SparkSession, folder: str, **params) -> str:
    """Identifies a fit: the statement tables' files with their sizes and times, and the model's settings."""
    parts = [MODEL_FORMAT, json.dumps(params, sort_keys=True)]
    for name in (STATEMENT_LINES, STATEMENT_UPLOADS):
        files = read_table(spark, folder, name).select(
            "_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("double"))
        parts += sorted(str(tuple(r)) for r in files.distinct().collect())
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _models_root(spark: SparkSession, folder: str, **params) -> str:
    return os.path.join(checkpoint_root(spark), "fintally", "category-models", data_fingerprint(spark, folder, **params))


def new_model_path(spark: SparkSession, folder: str, **params) -> str:
    """A fresh folder for a model trained on ``folder`` with ``params``; names sort by time."""
    return os.path.join(_models_root(spark, folder, **params), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def save_model(model: PipelineModel, path: str) -> None:
    """Save to a new folder, and mark it as finished when everything is written."""
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([("finished",)], "state string").coalesce(1).write.text(os.path.join(path, FINISHED))


def saved_model_paths(spark: SparkSession, folder: str, **params) -> list[str]:
    """Finished models of exactly these tables and settings, oldest first (a listing, no data read)."""
    pattern = os.path.join(_models_root(spark, folder, **params), "*", FINISHED)
    try:
        files = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("f")).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted({r.f.rsplit(f"/{FINISHED}/", 1)[0] for r in files})


FRAME_COLUMNS = ("line_id", "upload_id", "account_id", "txn_ts", "description", "description_clean", "amount", "amount_abs",
                 "merchant", "keyword_category", "category", "has_category_field", "day_of_week", "mode",
                 "sub_category", "direction", "has_direction_field")


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-labelled normalised lines with ``label`` and ``text``.

    The lines are checkpointed once: deciding the fallback text needs one
    pass over them and training or scoring needs more.
    """
    lines = reliable_checkpoint(labelled_lines(spark, folder).select(*FRAME_COLUMNS))
    return categorizer.with_training_labels(lines)


def has_descriptions(spark: SparkSession, folder: str) -> bool:
    """Whether any line has a description: a look at a few files, and at all lines only if those have none."""
    lines, uploads = read_table(spark, folder, STATEMENT_LINES), read_table(spark, folder, STATEMENT_UPLOADS)
    roles = statements.resolve_roles(uploads)
    few = [r.upload_id for r in roles.filter(F.col("status") == statements.STATUS_OK).select("upload_id").limit(PROBED_FILES).collect()]
    probed = [(lines.filter(F.col("upload_id").isin(few)), roles.filter(F.col("upload_id").isin(few)))] if few else []
    return any(categorizer.any_text(statements.normalize(statements.accepted_lines(*some)))
               for some in [*probed, (lines, roles)])


def labelled_frame(spark: SparkSession, folder: str, has_text: bool | None = None) -> DataFrame:
    """The rows of ``training_frame`` for reports that read them once, so nothing is written first."""
    if has_text is None:
        has_text = has_descriptions(spark, folder)
    return categorizer.with_training_labels(labelled_lines(spark, folder).select(*FRAME_COLUMNS), has_text)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_frame(spark, folder).select("line_id", "label", "text")


def categorizer_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return categorizer.categorizer_inputs(labelled_frame(spark, folder))


def standardize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return categorizer.standardize_amounts(training_frame(spark, folder))


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    return categorizer.one_hot_positions(training_frame(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return categorizer.stratified_split(training_frame(spark, folder))


def tfidf_description_features(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero TF-IDF weights (line_id, term, weight), vocabulary fitted on labelled lines."""
    frame = reliable_checkpoint(labelled_frame(spark, folder).select("line_id", "trains", "text", "amount_abs"))
    model = categorizer.fit_text_features(frame.filter(F.col("trains")))
    return categorizer.tfidf_terms(model, frame)


def _split_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled lines' model inputs, with ``label`` and ``split``."""
    frame = reliable_checkpoint(labelled_frame(spark, folder).filter("trains").select(
        "line_id", "trains", "label", *categorizer.INPUT_COLUMNS))
    split = categorizer.stratified_split(frame).select("line_id", "split")
    return frame.join(split, "line_id", "left")


def train_model(spark: SparkSession, folder: str, model_path: str | None = None,
                **params) -> tuple[PipelineModel, DataFrame]:
    """Fit the category model on the training rows and return it with the held-out report.

    The model is saved to ``model_path``, which must not exist yet (default:
    a new folder from ``new_model_path``). The report is empty when no test
    rows remain.
    """
    ensure_checkpoint_dir(spark)
    rows = _split_frame(spark, folder).persist()
    try:
        model = categorizer.fit_categorizer(rows.filter(F.col("split") == "train"), **params)
        save_model(model, model_path or new_model_path(spark, folder, **params))
        test = categorizer.predict(model, rows.filter(F.col("split") == "test").select(
            "line_id", "label", *categorizer.INPUT_COLUMNS))
        report = categorizer.classification_report(
            test.select(F.col("label").alias("truth"), F.col("predicted_category").alias("prediction")))
        report = reliable_checkpoint(report)
    finally:
        rows.unpersist()
    return model, report


def train_categorizer(spark: SparkSession, folder: str) -> DataFrame:
    return train_model(spark, folder)[1]


def load_or_train(spark: SparkSession, folder: str, model_path: str | None = None) -> PipelineModel:
    """The model at ``model_path``, else the newest one saved for these exact tables, else a new fit."""
    if model_path is not None:
        return PipelineModel.load(model_path)
    saved = saved_model_paths(spark, folder)
    return PipelineModel.load(saved[-1]) if saved else train_model(spark, folder)[0]


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The forest fitted on the training rows; each labelled line with its split and prediction.

    Fitting is deterministic for the same rows and seed, so a model already
    saved for exactly these tables is that same fit and is reused.
    """
    model = load_or_train(spark, folder)
    rows = _split_frame(spark, folder)
    return categorizer.predict(model, rows.select("line_id", "split", "label", *categorizer.INPUT_COLUMNS)) \
                      .select("line_id", "split", "label", "predicted_category")


def scored_lines(spark: SparkSession, folder: str, model: PipelineModel | None = None) -> DataFrame:
    """Every normalised line with merchant, keyword category and predicted category."""
    model = model or load_or_train(spark, folder)
    return categorizer.predict(model, labelled_frame(spark, folder))


def predict_categories(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every line's predicted category, by the model at ``model_path`` or else one trained on these tables.

    The rows are also written as CSV, to a new folder under ``predictions/`` in the checkpoint folder that the log names.
    """
    scored = reliable_checkpoint(scored_lines(spark, folder, load_or_train(spark, folder, model_path)).select(
        "line_id", "account_id", "txn_ts", "description", "amount", "predicted_category"))
    path = os.path.join(checkpoint_root(spark), "predictions", uuid.uuid4().hex)
    write_csv(scored, path)
    log.warning("predicted categories written to %s", path)
    return scored


def spend_by_predicted_category(spark: SparkSession, folder: str) -> DataFrame:
    return spending.spend_by_category(scored_lines(spark, folder), category="predicted_category")


def categorize_statements(spark: SparkSession, folder: str) -> DataFrame:
    return scored_lines(spark, folder).select(
        "line_id", "account_id", "txn_ts", "description", "amount", "amount_abs", "merchant",
        "keyword_category", "predicted_category")


def predicted_category_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly budget of every account from its bank statements, by predicted category."""
    targets = budget.budget_targets(read_table(spark, folder, ACCOUNTS))
    # The plan reads the lines twice, so they are scored first.
    scored = reliable_checkpoint(scored_lines(spark, folder).select(
        "upload_id", "account_id", "txn_ts", "amount", "direction", "has_direction_field", "predicted_category"))
    return budget.predicted_category_plan(scored, targets)


def category_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when the model and the keyword rules disagree, to tell when to train again."""
    return spending.category_drift(scored_lines(spark, folder), read_table(spark, folder, ACCOUNTS))


def keyword_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of keyword labels with users' own labels, per category."""
    frame = labelled_frame(spark, folder, has_text=True)  # the report doesn't use the text
    frame = frame.filter(F.col("has_category_field") & F.col("trains"))
    return categorizer.classification_report(
        frame.select(F.col("label").alias("truth"), F.col("keyword_category").alias("prediction")))
