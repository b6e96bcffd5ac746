"""Real CSV files, read in splits, load to the rows that their lines give, in a batch and as a stream."""

import datetime as dt

import pytest

from spendlens.plans.warehouse import Warehouse
from spendlens.schemas import CAMPAIGN, LANDED_SCHEMA
from spendlens.session import new_work_dir
from spendlens.sources import csv_files
from spendlens.sources.ingest import load_history

NOW = dt.datetime(2026, 1, 6, 6)
HEADER = "campaign_id,campaign_name,channel"
# Made-up deliveries with quoted line breaks, bad ids, carriage returns and empty lines.
FILES = {
    "dim_campaign/2026/01/05/a b+c.csv": ["﻿" + HEADER, *(f'{i},"name {i}\n{"x" * (i % 40)}",Search' if i % 7 == 0 else f"{i},name {i},Social\r" for i in range(200)), "", ""],
    "dim_campaign/2026/01/05/[1].csv": [HEADER, "12x,bad,Search", "300,good,Search", "", "301,late,Search"],
    "dim_campaign/2026/01/06/bad.csv": [HEADER, "x,y,z"],
    "dim_campaign/2026/01/06/header.csv": [HEADER],
    "dim_ad/2026/01/06/other.csv": ["ad_id,ad_group_id,ad_name", "1,2,x"],
}


@pytest.fixture
def folder(tmp_path):
    for path, lines in FILES.items():
        file = tmp_path / "landing area" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(tmp_path / "landing area")


@pytest.fixture
def small_splits(spark):
    for key, size in (("maxPartitionBytes", "500"), ("openCostInBytes", "100")):
        spark.conf.set(f"spark.sql.files.{key}", size)
    yield
    for key in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{key}")


def landed(spark):
    rows = [(path, NOW, i, line) for path, lines in FILES.items() for i, line in enumerate("\n".join(lines).split("\n"), 1)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_lines_of_split_files_are_numbered(spark, folder, small_splits):
    expected = [(path, i, line.removeprefix("﻿")) for path, _, i, line in landed(spark).collect()]
    assert rows(csv_files.read_lines(spark, folder), "path", "line_no", "line") == sorted(expected, key=str)
    assert rows(csv_files.files(spark, folder), "path") == sorted((path,) for path in FILES)


def test_results_are_those_of_reading_the_files_again(spark, folder):
    warehouse = Warehouse(spark, new_work_dir(spark, "results"))
    warehouse.load_csv_files(folder, CAMPAIGN, NOW)
    columns = ["path", "records", "rows_loaded", "rows_rejected", "status", "loaded_at"]
    again = load_history(landed(spark), warehouse.load_log(), NOW)
    found = warehouse.file_results(NOW)
    assert rows(found, *columns) == rows(again, *columns) and found.count() == 4
    errors = {r.path.split("/")[-1]: (r.first_error_row, r.first_error_column) for r in found.collect()}
    assert errors == {"a b+c.csv": (None, None), "[1].csv": (1, "campaign_id"), "bad.csv": (1, "campaign_id"), "header.csv": (None, None)}
    assert warehouse.file_results(NOW + dt.timedelta(hours=25)).count() == 0


def test_a_load_stopped_halfway_is_finished_once(spark, folder, monkeypatch):
    warehouse, append = Warehouse(spark, new_work_dir(spark, "stopped")), Warehouse.append_batch

    def failing(self, path, *rest, **more):
        if path.endswith("load_log"):
            raise RuntimeError("stopped")
        append(self, path, *rest, **more)

    monkeypatch.setattr(Warehouse, "append_batch", failing)
    with pytest.raises(RuntimeError):
        warehouse.load_csv_files(folder, CAMPAIGN, NOW)
    assert warehouse.file_results().count() == 0
    monkeypatch.undo()
    for _ in range(2):
        warehouse.load_csv_files(folder, CAMPAIGN, NOW)
        assert warehouse.raw(CAMPAIGN).count() == 203 and warehouse.file_results().count() == 4
