"""Test that processing and purging shuffle full rows only when necessary."""

from sunsift import Store
from sunsift.plans import processing, removal
from sunsift.schemas import HISTORY, STAGING, VALIDATED
from tests.support import (
    NO_BROADCAST_CONF,
    day,
    get_executed_plan,
    make_dataframe,
    make_reading,
    collect_sorted_rows,
    write_tables,
)


def test_merge_joins_only_readings_that_share_a_key(
    spark, settings, tmp_path, monkeypatch
):
    settings(NO_BROADCAST_CONF)
    existing_rows = [make_reading(day_no, [1]) for day_no in (1, 2)]
    store = Store(spark, write_tables(tmp_path, {VALIDATED: existing_rows}))
    incoming_rows = [
        make_reading(day_no, [n], upload_id=1, row_no=n)
        for n, day_no in enumerate((2, 3, 4, 4), 2)
    ]
    accepted_df = make_dataframe(spark, STAGING, incoming_rows).selectExpr(
        "*", "1L AS site_id", "0 AS warning_count"
    )
    joined_dates = []
    original_upsert = processing.upsert

    def spy_upsert(target_df, source_df, *args):
        joined_dates.extend(
            collect_sorted_rows(df, "reading_date") for df in (target_df, source_df)
        )
        return original_upsert(target_df, source_df, *args)

    monkeypatch.setattr(processing, "upsert", spy_upsert)
    with store.change() as txn:
        processing.merge_validated(txn, accepted_df)
    assert joined_dates == [[(day(2),)], [(day(2),), (day(4),)]]
    merged_df = store.read(VALIDATED).selectExpr(
        "reading_date", "idc_1", "least(validated_id, 3)"
    )
    assert collect_sorted_rows(merged_df) == [
        (day(1), 1, 1),
        (day(2), 2, 2),
        (day(3), 3, 3),
        (day(4), 5, 3),
    ]


def test_purge_distinguishes_similar_rows_without_shuffling_value_columns(spark):
    pairs = [
        ({"hw_id": None}, {"hw_id": None}),
        ({"hw_id": None}, {"hw_id": "null"}),
        ({"hw_id": None}, {"hw_id": ""}),
        ({"site_name": "a,b", "hw_id": "c"}, {"site_name": "a", "hw_id": "b,c"}),
        ({"idc_1": 1}, {"idc_2": 1}),
        ({"vdc_6": 1}, {"vdc_6": 1.0001}),
    ]
    staging_df, history_df = (
        make_dataframe(
            spark,
            table,
            (make_reading(upload_id=n, row_no=2, **row) for n, row in enumerate(rows)),
        )
        for table, rows in zip((STAGING, HISTORY), zip(*pairs))
    )
    reconciled_df = removal._reconcile_with_history(staging_df, history_df)
    assert collect_sorted_rows(reconciled_df) == [
        (n, 1, n == 0) for n in range(len(pairs))
    ]
    shuffles = [
        line
        for line in get_executed_plan(reconciled_df).splitlines()
        if "Exchange" in line
    ]
    assert shuffles and not any("idc_1" in line for line in shuffles)
