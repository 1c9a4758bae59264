import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clientela.sources import store as store_module
from clientela.sources.store import Table
from tests.support import assert_same_rows, settings, tuples

STOCK_TABLE = Table("stock", key=("item",))
PARTITIONED_TABLE = Table("by_year", key=("item",), partition_by=("amount",))


def rows(spark, values):
    return spark.sql(
        f"SELECT string(item), int(amount) FROM VALUES {values} AS t(item, amount)"
    )


@pytest.mark.parametrize("table", [STOCK_TABLE, PARTITIONED_TABLE])
def test_upserts_and_deletes_match_on_key(spark, store, table):
    with store.commit() as commit:
        commit.append(
            table, rows(spark, "('a', 1), ('a', 2), ('b', NULL), ('c', 4), (NULL, 5)")
        )
    with store.commit() as commit:
        commit.upsert(table, rows(spark, "('a', 6), (NULL, 7)"))
        commit.delete(table, rows(spark, "('c', 0), ('a', 0)"))
    assert_same_rows(tuples(store.read(table)), [("a", 6), ("b", None), (None, 7)])

    with store.commit() as commit:
        commit.append(table, rows(spark, "('c', 8)"))
    assert ("c", 8) in tuples(store.read(Table(table.name)))


def test_readers_see_only_completed_commits(spark, store):
    with store.commit() as commit:
        commit.replace(STOCK_TABLE, rows(spark, "('a', 1)"))
    snapshot_df = store.read(STOCK_TABLE)
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace(STOCK_TABLE, rows(spark, "('a', 2)"))
        commit.mark_applied("second")
        assert tuples(commit.read(STOCK_TABLE)) == [("a", 2)]
        raise KeyboardInterrupt
    assert tuples(store.read(STOCK_TABLE)) == [("a", 1)]
    assert not store.snapshot().has_applied("second")

    with store.commit() as commit:
        commit.replace(STOCK_TABLE, rows(spark, "('a', 3)"))
    assert (tuples(snapshot_df), tuples(store.read(STOCK_TABLE))) == (
        [("a", 1)],
        [("a", 3)],
    )
    assert len(store.unused_folders()) == 2
    assert store.snapshot().folder(STOCK_TABLE) not in store.unused_folders()


def test_second_concurrent_writer_to_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.replace(STOCK_TABLE, rows(spark, "('slow', 1)"))
        with store.commit() as fast_commit:
            fast_commit.replace(STOCK_TABLE, rows(spark, "('fast', 1)"))
    assert tuples(store.read(STOCK_TABLE)) == [("fast", 1)]


def test_accumulated_changes_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 3)
    folder_counts = []
    for amount in range(3):
        with store.commit() as commit:
            commit.upsert(
                STOCK_TABLE, rows(spark, f"('a', {amount}), ('x{amount}', 0)")
            )
            commit.delete(STOCK_TABLE, rows(spark, "('x1', 0)"))
        files = [
            file for file in store.read(STOCK_TABLE).inputFiles() if "/stock/" in file
        ]
        folder_counts.append(len({Path(file).parent for file in files}))
    assert sorted(tuples(store.read(STOCK_TABLE))) == [("a", 2), ("x0", 0), ("x2", 0)]
    assert folder_counts == [1, 1, 2]


def test_appends_can_be_compacted_by_table_name(spark, store):
    for values in ("('a', 1)", "('b', 2)"):
        with store.commit() as commit:
            commit.append(PARTITIONED_TABLE, rows(spark, values))
    with store.commit() as commit:
        commit.compact(Table(PARTITIONED_TABLE.name))
    assert sorted(tuples(store.read(PARTITIONED_TABLE))) == [("a", 1), ("b", 2)]
    assert Path(store.snapshot().folder(PARTITIONED_TABLE), "amount=2").is_dir()


def test_snapshot_reflects_latest_commit(store):
    for sequence in range(11):
        with store.commit() as commit:
            commit.mark_applied("feed", sequence)
        assert store.snapshot().has_applied("feed", sequence)
        assert not store.snapshot().has_applied("feed", sequence + 1)


def test_unrelated_files_in_table_folder_are_preserved(spark, store):
    unrelated_file = Path(store.location, STOCK_TABLE.name, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(LookupError):
        store.read(STOCK_TABLE)
    with store.commit() as commit:
        commit.replace(STOCK_TABLE, rows(spark, "('a', 1)"))
    assert tuples(store.read(STOCK_TABLE)) == [("a", 1)]
    assert unrelated_file.read_text() == "keep" and store.unused_folders() == []


def test_tiered_compaction_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    random_choice, expected = random.Random(4).choice, []
    for amount, op in enumerate(
        ["append", "append", "upsert", "delete"] * 3 + ["upsert"] * 2
    ):
        item = random_choice("ab")
        with store.commit() as commit:
            getattr(commit, op)(STOCK_TABLE, rows(spark, f"('{item}', {amount})"))
        expected = [row for row in expected if op == "append" or row[0] != item]
        expected += [] if op == "delete" else [(item, amount)]
        assert_same_rows(tuples(store.read(STOCK_TABLE)), expected)
    assert (
        len({Path(file).parent.name for file in store.read(STOCK_TABLE).inputFiles()})
        <= 3
    )


def test_empty_changes_write_nothing(spark, store):
    with store.commit() as commit:
        commit.replace(STOCK_TABLE, rows(spark, "('a', 1)"))
    paths_before = sorted(Path(store.location).rglob("*"))
    with store.commit() as commit:
        for op in (commit.append, commit.upsert, commit.delete):
            op(STOCK_TABLE, rows(spark, "('a', 2)").limit(0))
    assert sorted(Path(store.location).rglob("*")) == paths_before


def test_direct_parquet_read_cannot_return_duplicates_after_rerun(spark, store):
    for _ in range(2):
        with store.commit() as commit:
            commit.replace(STOCK_TABLE, rows(spark, "('a', 1)"))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{store.location}/{STOCK_TABLE.name}")
    assert spark.read.parquet(store.snapshot().folder(STOCK_TABLE)).count() == 1


def test_small_merge_shuffle_size_is_independent_of_table_size(spark, store):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def sum_by_item(df):
        return df.groupBy("item").agg(F.sum("amount").alias("amount"))

    def measure_merge_shuffle(num_rows):
        table = Table(f"of_{num_rows}", STOCK_TABLE.key)
        stock_df = spark.range(num_rows).toDF("item")
        stock_df = stock_df.withColumn("amount", F.xxhash64("item") % 1000)
        for batch_df in (
            stock_df,
            stock_df,
            stock_df.filter(F.col("item") % (num_rows // 10) == 0),
        ):
            bytes_before = get_shuffle_write_bytes()
            with store.commit() as commit:
                commit.merge(table, batch_df, sum_by_item)
        return get_shuffle_write_bytes() - bytes_before

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_bytes = measure_merge_shuffle(10_000)
        large_bytes = measure_merge_shuffle(100_000)
    assert 0 < large_bytes < 1.2 * small_bytes
