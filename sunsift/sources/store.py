"""A versioned Parquet table store with atomic multi-table transactions.

Spark cannot overwrite Parquet that it is reading, and a load updates up to seven tables. Jobs
therefore only write new folders, then commit by publishing a small version file that lists each
table's folders. An uncommitted job has no visible effect; no file is ever deleted or overwritten.

    <root>/<table>.parquet                 initial table data, used until it is rewritten
    <root>/<table>/<write>/day=<date>      data written by jobs
    <root>/_versions/<number>.json         manifest of each table's folders
"""

from __future__ import annotations

import copy
import json
import threading
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from sunsift.operators.partitioning import (
    repartition_in_chunks,
    needs_chunking,
    rebalance_for_write,
)
from sunsift.schemas import CORE_TABLES, FOREIGN_KEYS, Table
from sunsift.sources.folders import Folder
from sunsift.sources.literals import create_literal_df
from sunsift.workspace import new_scratch_path, collect_aggregates

_VERSIONS = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LARGE_TABLE_CODEC = "zstd"
_TIME_COLUMNS = ("created_at", "updated_at", "loaded_at")


class MissingTableError(LookupError):
    """The requested table does not exist in the store."""


class ConcurrentChangeError(RuntimeError):
    """Another job committed first. This transaction had no effect and can be retried."""


@dataclass
class WriteResult:
    """The row count of a write and lazy access to the written rows."""

    count: int
    read_back: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        return self.read_back()


@dataclass
class _Version:
    number: int = 0
    unix_micros: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """A read-only view of one version of a store."""

    def __init__(self, spark: SparkSession, root: Folder, version: _Version) -> None:
        self.spark = spark
        self._root = root
        self._version = version

    @property
    def uri(self) -> str:
        return self._root.uri

    @property
    def changed_at(self) -> Column:
        """The timestamp of this version, set on every row it inserted or updated."""
        return F.expr(f"timestamp_micros({self._version.unix_micros})")

    def has(self, table: Table) -> bool:
        return table.name in self._version.folders or self._root.exists(
            f"{table.name}.parquet"
        )

    def read(
        self,
        table: Table,
        missing_ok: bool = False,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema. With ``missing_ok``, a missing table is empty.

        If ``partitions`` is given, only folders that may contain their rows are listed and read.
        """
        folders = self._folders(table, partitions)
        if not (folders or missing_ok or self.has(table)):
            raise MissingTableError(f"There is no table {table.name} in {self.uri}.")
        return self._scan(table, folders)

    def paths(self, table: Table) -> list[str]:
        """Return a table's Parquet data paths, for external tools and retention jobs."""
        return [self._locate(folder) for folder in self._folders(table)]

    def last_batch(self, stream_id: str) -> int:
        """Return a stream's last committed micro-batch ID, or -1 if there is none."""
        return self._version.last_batches.get(stream_id, -1)

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        if table.name in self._version.folders:
            folders = self._version.folders[table.name]
        else:
            folders = [f"{table.name}.parquet"] if self.has(table) else []
        if partitions is None:
            return folders
        selected_partitions = {None, *partitions} if partitions else ()
        return [
            folder
            for folder in folders
            if _parse_partition(folder) in selected_partitions
        ]

    def _locate(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.uri}/{folder}"

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*map(self._locate, folders))


class Store(Snapshot):
    """The tables under ``root``, as of this instance's creation or its last refresh or commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, Folder(spark, root), _Version())
        self._turn = threading.RLock()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other jobs."""
        with self._turn:
            current_file, next_file = (
                _version_file(self._version.number + offset) for offset in (0, 1)
            )
            if (
                self._version.number
                and self._root.exists(current_file)
                and not self._root.exists(next_file)
            ):
                return
            if version_files := self._version_files():
                self._version = self._load(version_files[-1])

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error.

        A lock serializes transactions from threads that share this store, such as multiple streams.
        """
        with self._turn:
            self.refresh()
            version = copy.deepcopy(self._version)
            version.number += 1
            version.unix_micros = max(time.time_ns() // 1000, version.unix_micros + 1)
            yield Transaction(self.spark, self._root, version)
            self._publish(version)

    def working_copy(self, tables: Sequence[Table] = CORE_TABLES) -> Store:
        """Shallow-clone ``tables`` into a scratch store for dry runs. No data is copied."""
        scratch_store = Store(self.spark, new_scratch_path(self.spark, "store"))
        folders = {table.name: self.paths(table) for table in tables if self.has(table)}
        scratch_store._publish(
            _Version(folders=folders, last_ids=dict(self._version.last_ids))
        )
        return scratch_store

    def unused_paths(self, keep_versions: int) -> list[str]:
        """List paths written by past jobs that the latest ``keep_versions`` versions don't need.

        Deletion is left to the operator. Paths of in-progress writes are never listed.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        version_files = self._version_files()
        retained_versions = [
            self._load(name) for name in version_files[-keep_versions:]
        ]
        referenced = {
            folder
            for version in retained_versions
            for folder in chain(*version.folders.values())
        }
        unused = version_files[:-keep_versions]
        for table_name in retained_versions[-1].folders if retained_versions else ():
            for name in self._root.list(table_name):
                number = name.partition("-")[0]
                write_path = f"{table_name}/{name}"
                if (
                    number.isdigit()
                    and int(number) <= retained_versions[-1].number
                    and write_path not in referenced
                ):
                    partition_paths = set(
                        _list_partition_folders(self._root, write_path)
                    )
                    unused += (
                        sorted(partition_paths - referenced)
                        if partition_paths & referenced
                        else [write_path]
                    )
        return [self._locate(folder) for folder in unused]

    def _version_files(self) -> list[str]:
        names = self._root.list(_VERSIONS)
        return [f"{_VERSIONS}/{name}" for name in names if name.endswith(".json")]

    def _load(self, version_file: str) -> _Version:
        return _Version(**json.loads(self._root.read_text(version_file)))

    def _publish(self, version: _Version) -> None:
        name = _version_file(version.number)
        try:
            self._root.publish_text(name, json.dumps(asdict(version), indent=1))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"Another job has changed {self.uri}."
            ) from error
        self._version = version


class Transaction(Snapshot):
    """An uncommitted version of the store. Reads see the transaction's own writes.

    Rows with a null ID are new: they get an ID above all earlier ones and the transaction
    timestamp. IDs follow row order but are not consecutive. Writing to a missing table creates it.
    Different tables may be written from different threads.
    """

    def append(
        self, table: Table, df: DataFrame, order: Sequence[str] = ()
    ) -> WriteResult:
        """Append ``df`` as partitioned or, given ``order``, assign IDs in order and rebalance."""
        return self._write(table, df, replaced=[], order=order)

    def overwrite(self, table: Table, df: DataFrame) -> WriteResult:
        return self._write(table, df, replaced=self._folders(table))

    def rewrite(
        self,
        table: Table,
        transform_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | Collection[str] | None = None,
    ) -> WriteResult:
        """Replace the existing rows with the result of applying ``transform_fn`` to them.

        For a partitioned table, only the partitions that ``touching`` names or has rows in are
        read and written. They must cover every row that ``transform_fn`` adds, changes or reads.
        """
        return self._rewrite(table, transform_fn, touching, may_grow=True)

    def prune(
        self,
        table: Table,
        filter_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | Collection[str] | None = None,
    ) -> WriteResult:
        """Like :meth:`rewrite`, but ``filter_fn`` must not add rows to any partition.

        The write can then be chunked based on the existing rows, which keeps tasks small
        regardless of partition size.
        """
        return self._rewrite(table, filter_fn, touching, may_grow=False)

    def exchange(
        self,
        table: Table,
        filter_fn: Callable[[DataFrame], DataFrame],
        affected_df: DataFrame,
        fresh: DataFrame,
        order: Sequence[str],
    ) -> None:
        """In one write, :meth:`prune` the affected partitions and :meth:`append` in ``order``."""
        folders = self._folders(table, get_partitions(table, affected_df))
        self._write(table, fresh, folders, order, filter_fn)

    def record_batch(self, stream_id: str, batch_id: int) -> None:
        """Record the micro-batch this transaction commits so that a replay can be detected."""
        self._version.last_batches[stream_id] = batch_id

    def last_id(self, table: Table) -> int:
        """Return the highest ID in use.

        Dangling foreign keys are included so that orphaned rows never reference a new row.
        """
        if table.id_column is None or table.name in self._version.last_ids:
            return self._version.last_ids.get(table.name, 0)
        id_sources = [(table, table.id_column)]
        id_sources += [
            (fk.child, fk.column) for fk in FOREIGN_KEYS if fk.parent is table
        ]
        id_dfs = [
            self.read(source, missing_ok=True).select(column)
            for source, column in id_sources
        ]
        (max_id,) = collect_aggregates(
            reduce(DataFrame.union, id_dfs), F.max(table.id_column)
        )
        return max(max_id or 0, 0)

    def _rewrite(
        self,
        table: Table,
        transform_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame | Collection[str] | None,
        may_grow: bool,
    ) -> WriteResult:
        if isinstance(touching, DataFrame):
            touching = get_partitions(table, touching) if table.partitioning else None
        folders = self._folders(table, touching)
        if touching is not None and not touching:
            return WriteResult(0, partial(self._scan, table, folders))
        existing_df = self._scan(table, folders)
        if may_grow or not needs_chunking(existing_df, table):
            transformed_df = rebalance_for_write(
                transform_fn(existing_df), table.partitioning
            )
        else:
            transformed_df = repartition_in_chunks(
                transform_fn(existing_df), existing_df, table
            )
        return self._write(table, transformed_df, replaced=folders)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaced: Sequence[str],
        order: Sequence[str] = (),
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> WriteResult:
        last_id = self.last_id(table)
        partitioning = table.partitioning
        if order:
            # Break ties by partition value so a retried task sends the same IDs to each partition.
            tiebreakers = [F.expr(partitioning.value)] if partitioning else []
            numbered_df = self._complete(
                table, df.orderBy(*order, *tiebreakers), last_id
            )
            if filter_fn is None:
                df = rebalance_for_write(numbered_df, partitioning)
            else:
                df = _rebalance_with_retained(
                    table, numbered_df, self._scan(table, replaced), filter_fn
                )
        else:
            df = self._complete(table, df, last_id)
        observation = Observation()
        df = df.observe(
            observation,
            F.expr("count(*) AS count"),
            F.expr(f"max({table.id_column or 0}) AS last_id"),
        )
        write_path = f"{table.name}/{self._version.number}-{uuid.uuid4().hex}"
        if partitioning:
            output_df = df.withColumn(partitioning.name, F.expr(partitioning.value))
            writer = output_df.write.partitionBy(partitioning.name)
            writer.parquet(self._locate(write_path), compression=_LARGE_TABLE_CODEC)
            added_folders = _list_partition_folders(self._root, write_path)
        else:
            df.write.parquet(self._locate(write_path))
            added_folders = [write_path]

        metrics = observation.get
        replaced_folders = set(replaced)
        retained_folders = [
            folder for folder in self._folders(table) if folder not in replaced_folders
        ]
        self._version.folders[table.name] = retained_folders + added_folders
        if table.id_column:
            self._version.last_ids[table.name] = max(last_id, metrics["last_id"] or 0)
        return WriteResult(metrics["count"], partial(self._scan, table, added_folders))

    def _complete(self, table: Table, df: DataFrame, last_id: int) -> DataFrame:
        """Conform ``df`` to the table schema and generate IDs and timestamps for new rows.

        IDs are generated after a sort or in the write tasks, so retries cannot create duplicates.
        """
        input_columns = set(df.columns)
        exprs = {
            name: name if name in input_columns else "NULL" for name in table.types
        }
        if table.id_column:
            is_new = f"{exprs[table.id_column]} IS NULL"
            now = f"timestamp_micros({self._version.unix_micros})"
            defaults = dict.fromkeys(_TIME_COLUMNS, now)
            defaults[table.id_column] = f"{last_id + 1} + monotonically_increasing_id()"
            for name in defaults.keys() & exprs.keys():
                exprs[name] = f"IF({is_new}, {defaults[name]}, {exprs[name]})"
        return df.selectExpr(
            *(
                f"CAST({expr} AS {table.types[name]}) AS {name}"
                for name, expr in exprs.items()
            )
        )


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read ``tables`` from a single snapshot of the store at ``root``."""
    return list(map(Store(spark, root).read, tables))


def get_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the distinct partition values of ``df``: dates, or a fixed number of buckets."""
    partitions_df = df.select(partition_name(table.partitioning.value).alias("name"))
    return set(*collect_aggregates(partitions_df, collect_set("name")))


def partition_name(expr: str) -> Column:
    """Format the value of a SQL expression as Spark does in a partition folder name."""
    return F.expr(f"coalesce(string({expr}), '{_NULL_PARTITION}')")


def _rebalance_with_retained(
    table: Table,
    fresh: DataFrame,
    existing_df: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rebalance new and retained rows together, or chunk retained rows separately if large."""
    retained_df = filter_fn(existing_df).select(*table.types)
    if needs_chunking(existing_df, table):
        return rebalance_for_write(fresh, table.partitioning).union(
            repartition_in_chunks(retained_df, existing_df, table)
        )
    return rebalance_for_write(fresh.union(retained_df), table.partitioning)


def _list_partition_folders(root: Folder, write_path: str) -> list[str]:
    return [
        f"{write_path}/{name}"
        for name in root.list(write_path)
        if _parse_partition(name)
    ]


def _parse_partition(folder: str) -> str | None:
    """Return a folder's partition value, or None if it may contain rows of any partition."""
    name, _, value = folder.rpartition("/")[2].partition("=")
    return value if name in ("day", "bucket") else None


def _version_file(number: int) -> str:
    return f"{_VERSIONS}/{number:012d}.json"
