"""Price history from CSV files with different columns and odd fields."""

import pytest
from barlake.sources.csv_history import read_csv_history


def test_columns_are_found_by_name(spark, tmp_path):
    # made-up bars
    (tmp_path / "a.csv").write_text("﻿timestamp,close,high,low,open,volume,venue,symbol\n"
                                    '2024-05-01 00:00:00.000001,2.5,3,1,1.1,5,"x, ""y""\nz",007\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("note,symbol,volume,open,high,low,close,timestamp,venue,note\n"
                                    'n, ab ,,1e-7,2,1,0.1,2024-05-01T00:00:00+08:00,"",m\n'
                                    "n,ü,1,1,2,1,2,2024-05-01 00:01:00,NaN,m\n", encoding="utf-8")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_csv_history(spark, str(tmp_path)).selectExpr(
            "venue", "symbol", "unix_micros(ts) - 1714521600000000 at", "open", "high", "low", "close", "volume", "trades", "unreadable").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, rows)) == sorted([
        ('x, "y"\nz', "007", 1, 1.1, 3.0, 1.0, 2.5, 5.0, None, None),
        ("", " ab ", -8 * 3600 * 10 ** 6, 1e-7, 2.0, 1.0, 0.1, None, None, None),
        ("NaN", "ü", 60 * 10 ** 6, 1.0, 2.0, 1.0, 2.0, 1.0, None, None)])


def test_missing_files_and_columns_are_errors(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_history(spark, str(tmp_path / "none.csv"), "x", "y")
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(FileNotFoundError):
        read_csv_history(spark, str(tmp_path / "empty.csv"), "x", "y")
    (tmp_path / "short.csv").write_text("timestamp,open,high,low,close\n")
    with pytest.raises(ValueError, match="short.csv has no column symbol, volume"):
        read_csv_history(spark, str(tmp_path / "short.csv"), "x")
