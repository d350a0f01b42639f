"""Test the store's atomic commits, ID generation and data file immutability."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sunsift import Store
from sunsift.schemas import CORE_TABLES, RULEBOOK, SITES, STAGING
from sunsift.sources.store import ConcurrentChangeError, MissingTableError
from sunsift.workspace import (
    materialize,
    run_concurrently,
    get_shared_folder,
    temporary_scratch,
)
from tests.support import (
    day,
    make_dataframe,
    make_reading,
    collect_sorted_rows,
    write_tables,
)


def append(store, table, rows):
    new_df = make_dataframe(
        store.spark, table, [{table.id_column: None, **row} for row in rows]
    )
    with store.change() as txn:
        return txn.append(table, new_df)


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_new_store_has_all_core_tables_with_expected_schemas(spark, store):
    reopened_store = Store(spark, store.uri)
    for table in CORE_TABLES:
        assert reopened_store.read(table).dtypes == list(table.types.items())


def test_reading_missing_table_raises_unless_missing_ok(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        store.read(SITES)
    assert store.read(SITES, missing_ok=True).isEmpty()


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append(STAGING, make_dataframe(spark, STAGING, [make_reading()]))
        assert txn.read(STAGING).count() == 1
        raise ZeroDivisionError
    assert store.read(STAGING).isEmpty()
    assert Store(spark, store.uri).read(STAGING).isEmpty()


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as txn:
        txn.append(SITES, make_dataframe(spark, SITES, [{"site_name": "Late"}]))
        append(Store(spark, store.uri), SITES, [{"site_name": "Early"}])
    store.refresh()
    assert collect_sorted_rows(store.read(SITES), "site_name") == [("Early",)]


def test_append_assigns_increasing_ids_and_transaction_timestamp(store):
    append(store, STAGING, [make_reading(on=50 - n, row_no=n) for n in range(11, 50)])
    write_result = append(store, STAGING, [make_reading(row_no=99)])
    row_no_by_id = dict(
        collect_sorted_rows(store.read(STAGING), "staging_id", "row_no")
    )
    assert list(row_no_by_id.values()) == [*range(11, 50), 99]
    assert (
        write_result.count
        == write_result.rows.filter(
            write_result.rows.loaded_at == store.changed_at
        ).count()
        == 1
    )


def test_ids_are_not_reused_after_deletion(store):
    append(store, SITES, [{"site_name": "Alder"}])
    ((first_id,),) = collect_sorted_rows(store.read(SITES), "site_id")
    with store.change() as txn:
        txn.overwrite(SITES, txn.read(SITES).limit(0))
    assert (
        append(store, SITES, [{"site_name": "Birch"}]).rows.first().site_id > first_id
    )


def test_new_site_does_not_reuse_id_referenced_by_orphaned_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {SITES: [{"site_name": "Alder"}], RULEBOOK: [{"site_id": 2}]}
    )
    assert (
        append(Store(spark, data_dir), SITES, [{"site_name": "Birch"}])
        .rows.first()
        .site_id
        > 2
    )


def test_rewrite_replaces_only_affected_date_partitions(spark, store):
    append(store, STAGING, [make_reading(on=n) for n in (3, 3, 4, 15, None)])
    paths_before = set(store.paths(STAGING))
    with store.change() as txn:
        affected_df = make_dataframe(
            spark, STAGING, [make_reading(on=3), make_reading(on=None)]
        )
        txn.rewrite(STAGING, lambda df: df.limit(0), affected_df)
    assert collect_sorted_rows(store.read(STAGING), "reading_date") == [
        (day(4),),
        (day(15),),
    ]
    assert set(store.paths(STAGING)) < paths_before

    dropped_paths = paths_before - set(store.paths(STAGING))
    assert all(local_path(path).exists() for path in dropped_paths)
    assert dropped_paths < set(store.unused_paths(keep_versions=1))
    assert not dropped_paths & set(store.unused_paths(keep_versions=2))
    for unused_path in map(local_path, store.unused_paths(keep_versions=1)):
        assert not any(
            local_path(path).is_relative_to(unused_path)
            for path in store.paths(STAGING)
        )


def test_in_flight_writes_are_not_listed_as_unused(spark, store):
    with store.change() as txn:
        txn.append(SITES, make_dataframe(spark, SITES, [{"site_name": "Alder"}]))
        assert not set(txn.paths(SITES)) & set(store.unused_paths(keep_versions=1))


def test_working_copy_does_not_modify_source_store(spark, store):
    append(store, SITES, [{"site_name": "Alder"}])
    files_before = sorted(local_path(store.uri).rglob("*"))
    working_copy = store.working_copy()
    append(working_copy, SITES, [{"site_name": "Birch"}])
    assert collect_sorted_rows(working_copy.read(SITES), "site_name") == [
        ("Alder",),
        ("Birch",),
    ]
    assert sorted(local_path(store.uri).rglob("*")) == files_before
    assert local_path(working_copy.uri).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        inner_file, *_ = inner_df.inputFiles()
        assert local_path(inner_file).exists()
    assert not local_path(inner_file).exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
