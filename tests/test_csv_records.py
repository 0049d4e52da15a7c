"""Reading comma-separated files back, whatever their fields hold and wherever blocks end."""

from __future__ import annotations

import os
import random

import pytest

from kontor import jobs
from kontor.plans.layers import PROCESSED_COLUMNS, Layers, register_raw_tables
from kontor.plans.marts import SalesTables
from kontor.plans.quality import RAW_COLUMN_FILL_SQL
from kontor.schemas import RAW_TABLES
from kontor.sources.csv_records import read_csv, write_csv
from tests.compare import assert_same

ODD = ["a,b", 'q"u"o', "back\\slash", "line\nbreak", "cr\r\nlf", " outer ", "007", "é", None, "", '\\"', "lone\rcr", '"', "\n\n", '",\n"', "\\", "long " * 60]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(str(i), rng.choice(ODD), rng.choice(ODD)) for i in range(150)] + [("4", None, None)] * 2


@pytest.mark.parametrize("block_bytes", [40, 1000, 1 << 27])
def test_every_value_survives(spark, scratch, rows, block_bytes):
    write_csv(spark.createDataFrame(rows, "id string, text string, `other one` string").coalesce(2), scratch + "/t.csv")
    back = read_csv(spark, scratch + "/t.csv", block_bytes)
    assert back.columns == ["id", "text", "other one"]
    key = lambda row: [(v is None, v or "") for v in row]
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_one_large_file_is_read_by_several_tasks(spark, scratch, rows):
    write_csv(spark.createDataFrame(rows * 9, "id string, a string, b string").coalesce(1), scratch + "/t.csv")
    assert len([f for f in os.listdir(scratch + "/t.csv") if f.endswith(".csv")]) == 1
    back = read_csv(spark, scratch + "/t.csv", 10_000)
    assert back.count() == 9 * len(rows)
    assert read_csv(spark, scratch + "/t.csv", 10_000).rdd.getNumPartitions() >= os.path.getsize(next(
        os.path.join(scratch, "t.csv", f) for f in os.listdir(scratch + "/t.csv") if f.endswith(".csv"))) // 10_000


def _file(scratch, text):
    path = os.path.join(scratch, "made_up.csv")
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_windows_line_ends_and_no_last_line_end(spark, scratch):
    back = read_csv(spark, _file(scratch, 'a,b\r\n1,"x\r\ny"\r\n2,'))
    assert sorted(map(tuple, back.collect())) == [("1", "x\r\ny"), ("2", None)]


@pytest.mark.parametrize("text", ["a,b\n1,2,3\n", "a,b\n1\n", 'a,b\n1,"open\n2,3\n'])
def test_broken_records_stop_the_read(spark, scratch, text):
    with pytest.raises(Exception):
        read_csv(spark, _file(scratch, text)).collect()


def test_header_only_and_empty(spark, scratch):
    assert read_csv(spark, _file(scratch, "a,b\n")).collect() == []
    assert read_csv(spark, _file(scratch, "")).collect() == []


def test_processed_tables_equal_those_from_parquet(spark, scratch, odd_dir):
    tables = SalesTables(spark, odd_dir)
    for name in RAW_TABLES:
        write_csv(tables.raw(name), f"{scratch}/{name}.csv")
    assert_same(jobs.ingest_csv_extracts(spark, scratch, f"{scratch}/layers"), RAW_COLUMN_FILL_SQL, odd_dir)
    for name, columns in PROCESSED_COLUMNS.items():
        got, want = spark.table(f"processed.{name}"), tables.processed(name).select(*columns)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_registered_csv_tables_equal_the_files(spark, scratch, odd_dir):
    raw = SalesTables(spark, odd_dir)
    for name in RAW_TABLES:
        write_csv(raw.raw(name), f"{scratch}/{name}.csv")
    register_raw_tables(spark, scratch, Layers(spark, scratch + "/layers", prefix="c1_"), "csv").collect()
    for name in ("category", "customers", "order_lines"):
        got, want = spark.table(f"c1_raw.{name}"), raw.raw(name)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
