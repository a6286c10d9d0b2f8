"""Streaming jobs: deliveries in several files, a stop and resume, and a re-delivered file.

The final tables must equal the batch results over the whole table.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from fintally.operators import portfolio_sql, spending_sql, statements_sql
from fintally.streaming import holdings_stream, statement_stream
from fintally.streaming.upsert import append_batch
from tests.support import assert_same_rows, duck


def _deliveries(src: str, out: str, order_col: str, pieces: int) -> list[str]:
    """Split a table into delivery files by arrival time; returns their paths in arrival order."""
    table = pq.read_table(src).sort_by(order_col)
    os.makedirs(out)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_statement_streams_resume_and_match_batch(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    staged = _deliveries(os.path.join(folder, "statement_lines.parquet"), str(tmp_path / "staged"),
                         "received_at", 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    uploads = spark.read.parquet(os.path.join(folder, "statement_uploads.parquet"))
    state = str(tmp_path / "state")
    for path in staged[:2]:
        shutil.copy(path, inbox)
    statement_stream.run_statement_stream(spark, str(inbox), uploads, state, files_per_trigger=1)
    # Resume with the rest, plus the first file delivered again under a new name.
    # The job had stopped in the middle of the next batch, after one of its two writes.
    append_batch(spark.read.parquet(staged[2]), os.path.join(state, statement_stream.DELIVERIES))
    for path in staged[2:]:
        shutil.copy(path, inbox)
    shutil.copy(staged[0], inbox / "again.parquet")
    statement_stream.run_statement_stream(spark, str(inbox), uploads, state, files_per_trigger=1)
    con = duck(folder)
    assert_same_rows(statement_stream.current_lines_table(spark, state), con, statements_sql.UPSERTED_LINES)
    assert_same_rows(statement_stream.labelled_table(spark, state), con, statements_sql.LABELLED_CURRENT_LINES)
    assert_same_rows(statement_stream.quarantine_table(spark, state), con, statements_sql.QUARANTINED_LINES)
    assert_same_rows(statement_stream.monthly_totals(spark, state), con, spending_sql.MONTHLY_SPEND_TREND)
    assert_same_rows(statement_stream.account_balances(spark, state), con, spending_sql.ACCOUNT_BALANCES)


def test_holdings_stream_out_of_order(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    staged = _deliveries(os.path.join(folder, "holdings.parquet"), str(tmp_path / "staged"), "valued_at", 3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    state = str(tmp_path / "state")
    # Newest valuations first: older ones arriving later must change nothing.
    for path in reversed(staged):
        shutil.copy(path, inbox)
        holdings_stream.run_holdings_stream(spark, str(inbox), state)
    assert_same_rows(holdings_stream.latest_lots_table(spark, state), duck(folder), portfolio_sql.LATEST_HOLDINGS)
