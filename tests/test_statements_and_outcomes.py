"""CSV series, current statements and returns after signals, on small made-up rows with results worked out by hand."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F
from tessera.plans.statements import company_fundamentals, current_statement_lines
from tessera.sources.csv_series import read_csv_series
from tessera.sources.schemas import FILINGS


def test_csv_cells_are_found_by_header(spark, tmp_path):
    (tmp_path / "meter a.csv").write_text("date,x,OT\n2020-01-01 00:00:00,1.5,10\n\n2020-01-01 01:00:00,,11\r\n")
    (tmp_path / "series_id=b+1%2F2" ).mkdir()
    (tmp_path / "series_id=b+1%2F2" / "part-0.csv").write_text('OT,note,"x",date\n-1e3,"a, b",2,2021-05-05T07:00:00\n')
    (tmp_path / "empty.csv").write_text("")
    rows = read_csv_series(spark, str(tmp_path), ["OT", "x"], target="OT").orderBy("ts")
    assert rows.columns == ["series_id", "ts", "x", "OT"]
    assert [tuple(r) for r in rows.collect()] == [
        ("meter a", dt.datetime(2020, 1, 1, 0), 1.5, 10.0), ("meter a", dt.datetime(2020, 1, 1, 1), None, 11.0),
        ("b+1/2", dt.datetime(2021, 5, 5, 7), 2.0, -1000.0)]
    renamed = read_csv_series(spark, str(tmp_path), ["OT"], target="OT", renames={"date": "time", "OT": "oil"})
    assert renamed.columns == ["series_id", "time", "oil"]
    with pytest.raises(ValueError, match="(?s)y.*: y"):
        read_csv_series(spark, str(tmp_path), ["OT", "x", "y"], target="OT")


def test_large_csv_files_are_split_and_read_once(spark, tmp_path):
    lines = [f"{i}.5,{dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i)}" for i in range(20_000)]
    (tmp_path / "s.csv").write_text("\n".join(["OT,date", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = read_csv_series(spark, str(tmp_path), ["OT"], target="OT")
        assert read.agg(F.count("OT"), F.sum("OT"), F.countDistinct("ts")).first() == (20_000, sum(range(20_000)) + 10_000, 20_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _filings(spark, rows):
    """Filing lines from (receipt_no, account_id, account_name, sort_order, current_amount, prior_amount) of one company's year."""
    day = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(day, "00000001", r, "2023", "11011", "CFS", "재무상태표", a, n, "-", s, c, p, "KRW") for r, a, n, s, c, p in rows], FILINGS)


def test_only_the_newest_filing_counts(spark):
    name = "자산총계"
    new = [
        ("20240302000001", "ifrs-full_Assets", f" {unicodedata.normalize('NFD', name)}　", 7, "100", "-"),
        ("20240302000001", "ifrs-full_Assets", name, 3, "100", ""),
        ("20240302000001", "ifrs-full_Assets", name, None, "101", "-5"),
        ("20240302000001", "x", "a  B", None, "99999999999999999999", "1 "),
    ]
    old = [("20240301999999", "ifrs-full_Assets", name, 1, "7", "7")]
    want = {("ifrs-full_Assets", name, 3, 100, None), ("ifrs-full_Assets", name, None, 101, -5), ("x", "a  B", None, None, None)}
    columns = ["account_id", "account_name", "sort_order", "current_amount", "prior_amount"]
    for rows in (new, new + old, new * 2 + old * 3):
        got = current_statement_lines(_filings(spark, rows)).select(columns).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_company_fundamentals_take_the_first_amount(spark):
    rows = [("1", "ifrs-full_Liabilities", "l", 2, "50", ""), ("1", "ifrs-full_Liabilities", "m", None, "1", ""),
            ("1", "ifrs-full_Equity", "e", 1, "200", ""), ("1", "ifrs-full_Equity", "f", 1, "300", "")]
    (row,) = company_fundamentals(current_statement_lines(_filings(spark, rows))).collect()
    assert (row["liabilities"], row["equity"], row["debt_ratio"], row["assets"], row["revenue_vs_prior"]) == (50, 200, 25.0, None, None)


DAY = dt.date(2024, 1, 29)
