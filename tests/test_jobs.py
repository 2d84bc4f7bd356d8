"""The stored tables and the refresh job: layout, required columns, step
isolation, audit rows and resuming a stopped run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pricebars.schemas import RAW_PRICES
from pricebars.sources import tables

NOW = dt.datetime(2026, 12, 31, 18, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 12, 31)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_roundtrip_keeps_rows_and_layout(spark, data_dir, work_dir):
    src = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_prices")
    tables.create_tables(spark, work_dir)
    tables.write_table(src, work_dir, "raw_prices")
    back = tables.read_table(spark, work_dir, "raw_prices")
    assert rows_of(back) == rows_of(src)
    assert back.schema == RAW_PRICES or [f.name for f in back.schema] == [f.name for f in RAW_PRICES]
    years = {p.split("year=")[1][:4] for p in back.inputFiles()}
    assert years and all(y.isdigit() for y in years)


def test_null_key_write_fails_and_writes_nothing(spark, work_dir):
    tables.create_tables(spark, work_dir)
    bad = spark.createDataFrame([(None, "stock", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, None)],
                                RAW_PRICES.fields and "symbol string, asset_type string, date date, open double, "
                                "high double, low double, close double, volume double, ingested_at timestamp")
    with pytest.raises(Exception):
        tables.write_table(bad, work_dir, "raw_prices")
    assert tables.read_table(spark, work_dir, "raw_prices").count() == 0


def test_create_leaves_existing_table(spark, data_dir, work_dir):
    src = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_prices")
    tables.create_tables(spark, work_dir)
    tables.write_table(src, work_dir, "raw_prices")
    tables.create_tables(spark, work_dir)
    assert tables.read_table(spark, work_dir, "raw_prices").count() == src.count()


def audit(spark, root, run_id):
    log = tables.read_table(spark, root, "procedure_audit_log").where(f"run_id = '{run_id}'")
    return {r.procedure_name: r for r in log.collect()}
