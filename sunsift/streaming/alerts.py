"""Maintain alerts for strings that were weak on each of their inverter's latest reporting days.

The state (three readings per inverter) is kept in a store table and committed atomically with the
alerts. Each batch recomputes only the affected inverters, using a top-k that Spark partially
evaluates before the shuffle, and rewrites only their buckets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from sunsift.operators.joins import lookup
from sunsift.operators.merge import replace_groups, union_all
from sunsift.operators.ranking import first_per_key, top_n_per_key
from sunsift.operators.strings import to_string_readings
from sunsift.schemas import (
    CURRENTS,
    INVERTER_COLUMNS,
    READING_KEY,
    STAGING,
    Table,
    hash_partitioning,
)
from sunsift.sources.store import Transaction, Store, get_partitions
from sunsift.streaming.runner import start_stream
from sunsift.workspace import materialize

ALERT_DAYS = 3

LATEST_READINGS = Table(
    "latest_inverter_readings",
    {name: STAGING.types[name] for name in (*READING_KEY, "staging_id", *CURRENTS)},
    partitioning=hash_partitioning(INVERTER_COLUMNS),
)
ALERTS = Table(
    "weak_string_alerts",
    {
        **dict.fromkeys(INVERTER_COLUMNS, "string"),
        "string_number": "int",
        "first_date": "date",
        "last_date": "date",
        "last_deviation": "double",
    },
    partitioning=hash_partitioning(INVERTER_COLUMNS),
)


def keep_alerts_current(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Open and clear alerts as rows arrive in any order. Corrections replace that day's reading."""

    def update_alerts(txn: Transaction, new_readings: DataFrame) -> None:
        buckets = get_partitions(ALERTS, new_readings)
        inverters = new_readings.select(*INVERTER_COLUMNS).distinct()
        stored_readings = txn.read(LATEST_READINGS, missing_ok=True, partitions=buckets)
        previous_readings = lookup(
            stored_readings, inverters, INVERTER_COLUMNS, "left_semi"
        )
        latest_readings = materialize(
            _get_latest_readings(union_all([previous_readings, new_readings]))
        )
        for table, updates_df in (
            (LATEST_READINGS, latest_readings),
            (ALERTS, _find_open_alerts(latest_readings)),
        ):
            txn.rewrite(
                table,
                partial(replace_groups, groups=inverters, fresh=updates_df),
                buckets,
            )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return materialize(_get_latest_readings(batch_df), store.spark)

    readings = staged.select(*LATEST_READINGS.types).dropna(subset=READING_KEY)
    return start_stream(
        store, ALERTS.name, readings, update_alerts, prepare_batch, every
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    deduplicated_df = first_per_key(readings, READING_KEY, [desc("staging_id")])
    return top_n_per_key(
        deduplicated_df, INVERTER_COLUMNS, [desc("reading_date")], ALERT_DAYS
    )


def _find_open_alerts(latest_readings: DataFrame) -> DataFrame:
    return (
        to_string_readings(latest_readings)
        .filter("weak")
        .groupBy(*INVERTER_COLUMNS, "string_number")
        .agg(
            expr("count(*) AS weak_days"),
            expr("min(reading_date) AS first_date"),
            expr("max(reading_date) AS last_date"),
            expr("max_by(deviation, reading_date) AS last_deviation"),
        )
        .filter(f"weak_days = {ALERT_DAYS}")
    )
