"""Uploaded files from bytes to results, worked by hand. All files here are made up."""

import datetime as dt

import pytest
from fintally.plans import upload_reports
from fintally.sources.uploaded_files import parse_records

WIDE = ('Ref;Branch;Note;Posted;Date;Description;AMOUNT\r\n'
        '1;a;b;c;2024-03-05;"Café ""Blue""\nMain St; 2";-12.50\r\n'
        '\r\n2;a;b;c;2024-03-06;Payroll;900;extra\r\n3;a;b;c;pending;x;1\r\n')


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day = dt.datetime(2024, 4, 1)
    coffee = "date,description,amount\n2024-03-01,Coffee,-3\n2024-03-01,Coffee,-3\n"
    files = [
        (1, 7, "statement", "wide.csv", ";", "Windows-1252", WIDE.encode("cp1252"), day),
        (2, 7, "statement", "coffee.csv", None, None, b"\xef\xbb\xbf" + coffee.encode(), day),
        (3, 7, "statement", "again.csv", ",", "utf-8", coffee.replace("03-01,C", "03-01 08:00:00,C").encode(), day),
        (4, 7, "statement", "open.csv", ",", "UTF-8", b'date,amount\n2024-03-01,"5\n', day),
        (5, 7, "statement", "bytes.csv", ",", "UTF-8", b"date,amount\n2024-03-01,\xff\n", day),
        (6, 7, "expenses", "sheet.csv", "|", None, b"Category| Amount \nFood|30\nRent|60\nSalary|500\n", day),
        (7, 7, "portfolio", "lots.csv", "\t", None,
         b"asset_name\tcategory\tamount_invested\tcurrent_value\tdate_invested\nA\tx\t100\t150\t?\nB\tx\t0\t5\t\nC\ty\t100\t80\t\n", day),
        (8, 7, "portfolio", "empty.csv", ",", None, b"asset_name,category,amount_invested,current_value,date_invested", day),
        (9, 7, "portfolio", "other.csv", ",", None, b"asset_name\nA\n", day)]
    path = tmp_path_factory.mktemp("uploads")
    spark.createDataFrame(files, "file_id long, account_id long, kind string, file_name string, delimiter string, "
                          "encoding string, content binary, uploaded_at timestamp").write.parquet(f"{path}/uploaded_files.parquet")
    spark.createDataFrame([(7, 1000.0, 0.1)], "account_id long, monthly_income double, savings_rate double").write.parquet(
        f"{path}/accounts.parquet")
    return str(path)


def test_records_of_odd_files():
    assert parse_records(b'a,"b ""c"" \r\n",\r,x', None, None) == [["a", 'b "c" \r\n', None], [None, "x"]]
    assert parse_records(b"", ",", "UTF-8") == []
    for content, delimiter, encoding in ((b'a,"b', ",", None), (b"\x81", ",", "windows-1252"), (b"a", "#", None), (b"a", ",", "utf-7")):
        with pytest.raises(ValueError):
            parse_records(content, delimiter, encoding)


def test_cells_keep_names_and_places(spark, folder):
    cells = {(r.file_id, r.row_no, r.column_no): (r.column_name, r.cell) for r in upload_reports.read_uploaded_files(spark, folder).collect()}
    assert cells[1, 1, 6] == ("description", 'Café "Blue"\nMain St; 2')
    assert cells[1, 2, 8] == (None, "extra")
    assert cells[6, 1, 2] == ("amount", "30")
    assert {key[0] for key in cells} == {1, 2, 3, 6, 7, 9}


def test_statements_merge_into_one_ledger(spark, folder):
    rows = upload_reports.import_statement_files(spark, folder).collect()
    assert sorted((r.file_id, r.row_no, float(r.amount)) for r in rows) == [
        (1, 1, -12.5), (1, 2, 900.0), (2, 1, -3.0), (2, 2, -3.0), (3, 1, -3.0), (3, 2, -3.0)]
    ledger = {r.description_clean: r[4:] for r in upload_reports.merge_overlapping_statements(spark, folder).collect()}
    assert ledger["coffee"] == (2, 2, 4, 2) and ledger["payroll"] == (1, 1, 1, 0)


def test_sheets_and_portfolios(spark, folder):
    plan = sorted(upload_reports.budget_expense_files(spark, folder).collect())
    assert [tuple(r) for r in plan] == [(6, 7, "Food", 30.0, 300.0, 270.0, 100.0, 900.0), (6, 7, "Rent", 60.0, 600.0, 540.0, 100.0, 900.0)]
    lots, empty = sorted(upload_reports.analyze_portfolio_files(spark, folder).collect())
    assert (lots.lots, float(lots.net_profit), lots.best_asset, lots.best_pct, lots.worst_asset) == (3, 35.0, "A", 50.0, "C")
    assert (empty.file_id, empty.lots, empty.net_profit_pct, empty.best_asset) == (8, 0, 0.0, None)
