"""End-to-end CLI tests, from initializing an empty store to generating reports."""

import csv
from pathlib import Path

import pytest

from sunsift import Store
from sunsift.cli import main
from sunsift.queries.catalog import QUERIES
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sunsift.cli.build_session", lambda: spark)
    return lambda *args: main(["--store", str(tmp_path / "store"), *map(str, args)])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: collect_sorted_rows(
        Store(spark, str(tmp_path / "store")).read(table), *columns
    )


def test_load_daily_lists_every_failed_file_and_saves_full_report(
    spark, run, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index in range(60):
        (input_dir / f"{index}.csv").touch()
    assert run("set-up") == 0
    assert run("load-daily", "--csv", input_dir, "--output", tmp_path / "report") == 1
    assert capsys.readouterr().err.count(".csv failed: The file is empty.") == 60
    assert spark.read.parquet(str(tmp_path / "report")).count() == 60


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []


def test_uninitialized_store_fails_with_clear_error(run, capsys):
    assert run("process") == 1
    assert "There is no table" in capsys.readouterr().err
