"""A Parquet table store with atomic multi-table commits.

A job writes to new folders and then adds a small commit file listing the folders that make up each
table. Readers use the latest commit, so they are unaffected by a failed or cancelled job, and a
rerun replaces a result without modifying files they may still be reading::

    <store>/_commits/000000000002.json
    <store>/<table>/_versions/commit=000000000002-1f3a9c0d/[year=2026/]part-*.parquet

Other tools ignore ``_versions``, so they cannot read superseded versions as extra rows.
Upserts and deletes are merge-on-read: only changed rows or keys are written, and readers filter
out older rows with those keys. Files are never deleted; :meth:`Store.unused_folders` lists the
folders that can be cleaned up. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.plans.joins import BROADCAST_KEYS, lookup_join, union_by_name
from clientela.plans.staging import stage
from clientela.sources.filesystem import Folder

# Tiered compaction: this many versions of one generation are compacted into one of the next, so a
# row is rewritten only once each time the commit count grows by this factor.
COMPACT_AFTER = 24
FOLDED, WHOLE = "-folded", "-whole"
DELETED_KEYS_SUFFIX = ".deleted"
VERSIONS_FOLDER = "_versions"

RowFilter = Callable[[DataFrame], DataFrame]


class StoreError(LookupError):
    """Raised when a table is missing from the store or unavailable in the requested form."""


@dataclass(frozen=True)
class Table:
    """A stored table. Upserts and deletes match on ``key``, which need not be unique."""

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


class Snapshot:
    """A view of the store's tables as of one commit."""

    def __init__(self, spark: SparkSession, location: str, state: dict):
        self.spark = spark
        self._location = location
        self._state = state

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self._state["tables"]

    def has_applied(self, load_id: str, sequence: int = 0) -> bool:
        """Return whether this load was marked as applied at this sequence number or a later one."""
        return self._state["applied"].get(load_id, -1) >= sequence

    def folder(self, table: Table) -> str:
        """Return the path of a single-folder result, such as an export or a model."""
        entry = self._entry(table)
        if len(entry["rows"]) > 1 or entry["deletes"]:
            raise StoreError(
                f"{table.name} is made of several folders and has to be read"
            )
        return self._folder(table.name, entry["rows"][0])

    def read(self, table: Table, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally only those matching ``lookup_keys``.

        ``lookup_keys`` has some or all of the key columns and is evaluated more than once. If it
        is small, stored rows are filtered at the scan, so unmatched rows are never shuffled.
        """
        entry = self._entry(table)
        if entry["schema"] is None:
            raise StoreError(f"{table.name} is a folder of files, not a table")
        return self._current(table.name, entry, _build_row_filter(lookup_keys))

    def _current(self, name: str, entry: dict, row_filter: RowFilter) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        key = entry["key"]
        rows = row_filter(self._scan(name, entry["rows"], schema))
        if changes := self._changed_keys(name, entry):
            commit_number = F.substring_index("commit", "-", 1).cast("bigint")
            latest_commit = F.max(commit_number).alias("_changed_in")
            changed_keys = (
                row_filter(union_by_name(*changes)).groupBy(*key).agg(latest_commit)
            )
            rows = lookup_join(rows, changed_keys, key, "left")
            rows = rows.filter(commit_number >= F.zeroifnull("_changed_in"))
        return rows.select(*schema.names)

    def _changed_keys(self, name: str, entry: dict) -> list[DataFrame]:
        schema = StructType.fromJson(entry["schema"])
        key_schema = StructType([schema[column] for column in entry["key"]])
        sources = {name: entry["upserts"], name + DELETED_KEYS_SUFFIX: entry["deletes"]}
        return [
            self._scan(*source, key_schema) for source in sources.items() if source[1]
        ]

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise StoreError(f"{self._location} holds no table {table.name}")
        return self._state["tables"][table.name]

    def _folder(self, name: str, version: str) -> str:
        return f"{self._location}/{name}/{VERSIONS_FOLDER}/commit={version}"

    def _scan(self, name: str, versions: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("commit", "string")
        )
        folders = (self._folder(name, version) for version in versions)
        return reader.option(
            "basePath", f"{self._location}/{name}/{VERSIONS_FOLDER}"
        ).parquet(*folders)


class Commit(Snapshot):
    """An open transaction. It reads its own writes; other readers see them only once it commits.

    A commit may write to each table once and delete from it once. An empty change writes nothing,
    unless it creates the table.
    """

    def __init__(self, spark: SparkSession, location: str, state: dict, number: int):
        super().__init__(spark, location, state)
        self._version = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        self._amended: set[Table] = set()

    def mark_applied(self, load_id: str, sequence: int = 0) -> None:
        """Mark a load as applied in this commit so that it is not applied again."""
        self._state["applied"][load_id] = sequence

    def new_folder(self, table: Table) -> str:
        """Return a new output path whose contents will replace a non-Parquet result."""
        self._state["tables"][table.name] = _new_table_entry(
            table, None, [self._version]
        )
        return self._folder(table.name, self._version)

    def forget(self, table: Table) -> None:
        """Drop the table from the store's metadata without deleting its files."""
        self._state["tables"].pop(table.name, None)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return them as stored."""
        self.forget(table)
        return self.append(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return them as stored."""
        if self.has(table) and (rows := stage(rows)).isEmpty():
            return rows
        self._write(table, rows, self._version)
        return self._scan(table.name, [self._version], rows.schema).select(
            *rows.columns
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""
        if self.has(table):
            if (rows := stage(rows)).isEmpty():
                return
            self._entry(table)["upserts"].append(self._version)
        self._write(table, _sort_partitions_by_key(rows, table), self._version)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` that were written by earlier commits."""
        if self.has(table) and not (keys := stage(keys.select(*table.key))).isEmpty():
            self._write_deletes(table, keys, self._version)

    def merge(
        self, table: Table, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``rows`` with the stored rows that share their keys, apply ``combine`` and upsert.

        ``rows`` must already be in combined form, and is evaluated several times.
        """
        if self.has(table):
            rows = combine(self.read(table, rows.select(*table.key)).unionByName(rows))
        self.upsert(table, rows)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single version, dropping superseded and deleted rows."""
        self._fold(table, lambda version: True, self._version + WHOLE)

    def finish(self) -> None:
        """Compact each generation that reached ``COMPACT_AFTER`` versions in this commit."""
        for table in filter(self.has, list(self._amended)):
            for generation in count():
                entry = self._entry(table)
                in_generation = partial(_is_of_generation, generation)
                if (
                    sum(map(in_generation, entry["rows"] + entry["deletes"]))
                    < COMPACT_AFTER
                ):
                    break
                self._fold(
                    table, in_generation, self._version + FOLDED * (generation + 1)
                )

    def _fold(
        self, table: Table, should_compact: Callable[[str], bool], version: str
    ) -> None:
        """Compact the newest versions into their current rows plus tombstones for older rows."""
        entry = self._entry(table)
        stored_table = Table(
            table.name, tuple(entry["key"]), tuple(entry["partition_by"])
        )
        to_compact = dict(entry)
        for field in ("rows", "upserts", "deletes"):
            to_compact[field] = list(filter(should_compact, entry[field]))
            entry[field] = list(filterfalse(should_compact, entry[field]))
        if entry["rows"] and (changes := self._changed_keys(table.name, to_compact)):
            self._write_deletes(
                stored_table,
                union_by_name(*changes).select(*stored_table.key).distinct(),
                version,
            )
        if to_compact["rows"]:
            rows = self._current(table.name, to_compact, _build_row_filter(None))
            self._write(
                stored_table, _sort_partitions_by_key(rows, stored_table), version
            )

    def _write(self, table: Table, rows: DataFrame, version: str) -> None:
        writer = rows.write.partitionBy(*table.partition_by)
        writer.parquet(self._folder(table.name, version))
        empty_entry = _new_table_entry(table, rows.schema.jsonValue(), [])
        self._state["tables"].setdefault(table.name, empty_entry)["rows"].append(
            version
        )
        self._amended.add(table)

    def _write_deletes(self, table: Table, keys: DataFrame, version: str) -> None:
        keys.write.parquet(self._folder(table.name + DELETED_KEYS_SUFFIX, version))
        self._entry(table)["deletes"].append(version)
        self._amended.add(table)


class Store:
    """A folder of result tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.location, self._load(self._latest_number()))

    def read(self, table: Table) -> DataFrame:
        """Read the current rows of one table."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit the block's writes on exit. Nothing is committed if it raises."""
        number = self._latest_number() + 1
        state = self._load(number - 1)
        state_before = json.dumps(state)
        commit = Commit(self.spark, self.location, state, number)
        yield commit
        commit.finish()
        if (state_after := json.dumps(state)) != state_before:
            self._commits.create_text(_commit_file_name(number), state_after)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, safe to delete while no job uses the store."""
        referenced = set()
        for name, entry in self._load(self._latest_number())["tables"].items():
            folders = {
                name: entry["rows"],
                name + DELETED_KEYS_SUFFIX: entry["deletes"],
            }
            for folder, versions in folders.items():
                referenced.update((folder, f"commit={version}") for version in versions)
        return [
            f"{self.location}/{name}/{VERSIONS_FOLDER}/{child}"
            for name in Folder(self.spark, self.location).names()
            for child in Folder(
                self.spark, f"{self.location}/{name}/{VERSIONS_FOLDER}"
            ).names()
            if child.startswith("commit=") and (name, child) not in referenced
        ]

    def _latest_number(self) -> int:
        """Binary search for the latest commit number. Gapless numbering avoids a folder listing."""

        def is_missing(number: int) -> bool:
            return not self._commits.holds(_commit_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, number: int) -> dict:
        if number == 0:
            return {"applied": {}, "tables": {}}
        return json.loads(self._commits.read_text(_commit_file_name(number)))


def _build_row_filter(lookup_keys: DataFrame | None) -> RowFilter:
    """Build a filter that applies min/max predicates for data skipping, then a key semi join."""
    if lookup_keys is None:
        return lambda rows: rows
    columns = lookup_keys.columns
    bounds = (F.struct(F.min(column), F.max(column)) for column in columns)
    key_count, *bounds = lookup_keys.agg(F.count("*"), *bounds).first()
    keys = (
        F.broadcast(lookup_keys)
        if key_count <= BROADCAST_KEYS
        else lookup_keys.distinct()
    )

    def filter_rows(rows: DataFrame) -> DataFrame:
        for column, (lower, upper) in zip(columns, bounds):
            if isinstance(lower, (int, str)):
                rows = rows.filter(
                    F.col(column).between(lower, upper) | F.col(column).isNull()
                )
        return lookup_join(rows, keys, columns, "left_semi")

    return filter_rows


def _sort_partitions_by_key(rows: DataFrame, table: Table) -> DataFrame:
    return (
        rows.sortWithinPartitions(*table.partition_by, *table.key)
        if table.key
        else rows
    )


def _is_of_generation(generation: int, version: str) -> bool:
    return version.count(FOLDED) == generation and not version.endswith(WHOLE)


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _new_table_entry(table: Table, schema: dict | None, versions: list[str]) -> dict:
    metadata = {"schema": schema, "key": table.key, "partition_by": table.partition_by}
    return {**metadata, "rows": versions, "upserts": [], "deletes": []}
