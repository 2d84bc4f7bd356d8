"""Versions of stored tables: what a change writes, and what readers see meanwhile."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pricebars.plans import refresh as rf
from pricebars.schemas import RAW_PRICES
from pricebars.sources import tables

NOW = dt.datetime(2026, 12, 31, 18, 0, tzinfo=dt.timezone.utc)


def bar(day, close, symbol="AAA"):
    return (symbol, "stock", day, close, close, close, close, 1.0, None)


def store(spark, root):
    days = [dt.date(y, m, 5) for y in (2023, 2024, 2025) for m in range(1, 13)]
    tables.write_table(spark.createDataFrame([bar(d, 2.0) for d in days], RAW_PRICES), root, "raw_prices")


def files(spark, root, name="raw_prices"):
    found = {}
    for f in tables.read_table(spark, root, name).inputFiles():
        found.setdefault(int(f.split("year=")[1][:4]), set()).add(f)
    return found


def test_reader_keeps_its_version_and_never_breaks_a_writer(spark, work_dir, monkeypatch):
    store(spark, work_dir)
    reading, commit = tables.read_table(spark, work_dir, "raw_prices"), tables._commit

    def read_then_commit(*args):
        assert tables.read_table(spark, work_dir, "raw_prices").count() == 36
        commit(*args)

    monkeypatch.setattr(tables, "_commit", read_then_commit)
    tables.replace_table(spark.createDataFrame([bar(dt.date(2026, 1, 2), 1.0)], RAW_PRICES), work_dir, "raw_prices")
    assert reading.count() == 36 and tables.read_table(spark, work_dir, "raw_prices").count() == 1


def test_second_writer_fails(spark, work_dir):
    store(spark, work_dir)
    row = spark.createDataFrame([bar(dt.date(2026, 1, 2), 1.0)], RAW_PRICES)

    def meanwhile(stored):
        tables.write_table(row, work_dir, "raw_prices")
        return stored

    with pytest.raises(RuntimeError):
        tables.change_years(spark, work_dir, "raw_prices", None, meanwhile)
    assert tables.read_table(spark, work_dir, "raw_prices").count() == 37


def test_shared_table_leaves_its_source_alone(spark, data_dir, work_dir):
    source = os.path.join(data_dir, "sf0.001")
    n = tables.read_table(spark, source, "raw_prices").count()
    tables.share_table(spark, source, work_dir, "raw_prices")
    again = f"{work_dir}/again"
    tables.share_table(spark, work_dir, again, "raw_prices")
    for root in (work_dir, again):
        tables.write_table(spark.createDataFrame([bar(dt.date(2026, 1, 2), 1.0, "ZZZ")], RAW_PRICES), root, "raw_prices")
        assert tables.read_table(spark, root, "raw_prices").count() == n + 1
    with pytest.raises(ValueError):
        tables.replace_table(tables.read_table(spark, source, "raw_prices"), source, "raw_prices")


def test_refresh_from_a_date_on(spark, work_dir):
    store(spark, work_dir)
    rf.refresh(spark, work_dir, dt.date(2025, 12, 6), NOW, "whole")
    before = files(spark, work_dir, "technical_indicators")
    rows = tables.read_table(spark, work_dir, "technical_indicators").drop("calculated_at").orderBy("date").collect()
    rf.refresh(spark, work_dir, dt.date(2025, 12, 6), NOW, "later", since=dt.date(2025, 3, 1))
    after = files(spark, work_dir, "technical_indicators")
    assert {y for y in after if after[y] != before[y]} == {2025}
    assert tables.read_table(spark, work_dir, "technical_indicators").drop("calculated_at").orderBy("date").collect() == rows
