"""Test distributed primitives against brute-force results and verify their physical plans."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations
from statistics import median_low
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clientela.operators import baskets, summaries, years
from clientela.operators.mailing import mailing_list
from clientela.plans import joins, ordering, staging, tile_search
from clientela.plans.components import connected_components
from clientela.plans.similarity import find_similar_sets
from clientela.queries import sql
from clientela.queries.common import load_orders, load_records, load_sales
from tests import example
from tests.support import assert_same_rows, connect_duckdb, settings, tuples

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    # AQE splits skewed partitions by map task, so the upstream stage must keep multiple tasks.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def many_slices(spark):
    """Disable partition coalescing so small inputs stay distributed like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(v) for name, v in columns.items()})
    )


def make_skewed_values(count=900):
    """Return (group, value) pairs with one group in about half the rows and one value in a third."""
    choice = random.Random(3).choice
    return [
        (
            choice(["hot", choice([None, "a", "b", "x", "y"])]),
            choice([7, *[choice(range(-50, 400))] * 2]),
        )
        for _ in range(count)
    ]


def capture_query_plan(df, capsys, mode="formatted"):
    df.collect()
    df.explain(mode)
    return capsys.readouterr().out


def test_rows_are_numbered_across_partitions(spark, many_slices):
    values = [value for _, value in make_skewed_values()]
    df = make_df(spark, value=values, id=range(len(values)))
    expected = sorted(
        zip(values, range(len(values))), key=lambda row: (-row[0], row[1])
    )
    numbered_df = ordering.number_rows(df, [F.desc("value"), "id"])
    assert numbered_df.rdd.getNumPartitions() > 4
    assert tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]


def test_running_aggregates_span_partitions(spark, many_slices):
    groups, values = zip(*make_skewed_values())
    df = make_df(spark, id=range(len(values)), group=groups, value=values)
    value_col = F.col("value")

    def accumulate_by_group(combine):
        for group in set(groups):
            ids = [id_ for id_, row_group in enumerate(groups) if row_group == group]
            yield from zip(ids, accumulate((values[id_] for id_ in ids), combine))

    totals_df = ordering.add_running_totals(df, ["group"], ["id"], result=value_col)
    maxima_df = ordering.add_running_maxima(df, ["group"], ["id"], result=value_col)
    global_totals_df = ordering.add_running_totals(df, [], ["id"], result=value_col)
    assert_same_rows(
        tuples(totals_df, "id", "result"), accumulate_by_group(int.__add__)
    )
    assert_same_rows(tuples(maxima_df, "id", "result"), accumulate_by_group(max))
    assert_same_rows(
        tuples(global_totals_df, "id", "result"), enumerate(accumulate(values))
    )


def test_medians_are_exact(spark, many_slices):
    groups, values = zip(*make_skewed_values())
    df = make_df(spark, group=groups, value=values)
    medians_df = ordering.compute_lower_medians(df, ["group"], "value")
    expected = [
        (group, size, median_low(v for g, v in zip(groups, values) if g == group))
        for group, size in Counter(groups).items()
    ]
    assert_same_rows(tuples(medians_df), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, node) for node in range(400, 600)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    src, dst = zip(*edges)
    roots = tuples(connected_components(make_df(spark, a=src, b=dst)))
    assert_same_rows(
        roots,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.7, 2), (0.5, 2), (0.7, 1000)])
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold, crowded):
    monkeypatch.setattr(joins, "TILE_SIDE", 7)
    rng = random.Random(11)
    token_sets = [
        set(rng.sample("abcdefghijklmn", rng.choice([1, 2, 3, 7, 9, 10])))
        for _ in range(250)
    ]
    df = make_df(spark, id=range(len(token_sets)), tokens=map(sorted, token_sets))
    pairs = combinations(enumerate(token_sets), 2)
    scored_pairs = ((i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in pairs)
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert any(similarity == threshold for *_, similarity in expected)
    assert_same_rows(tuples(find_similar_sets(df, threshold, crowded)), expected)


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.7, 10_000), (0.5, 100), (1.0, 10_000)]
)
def test_in_task_bucket_splitting_matches_brute_force(
    spark, monkeypatch, threshold, crowded
):
    monkeypatch.setattr(tile_search, "SPLIT_COST", 0)
    monkeypatch.setattr(tile_search, "STEP", 500)
    monkeypatch.setattr("clientela.plans.similarity.BROADCAST_KEYS", 0)
    rng = random.Random(12)
    token_sets = [set(rng.sample(range(18), rng.randint(1, 12))) for _ in range(700)]
    token_sets += [
        set(rng.sample(range(300), rng.randint(220, 270))) for _ in range(30)
    ]
    df = make_df(spark, id=range(len(token_sets)), tokens=map(list, token_sets))
    pairs = combinations(enumerate(token_sets), 2)
    scored_pairs = ((i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in pairs)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        actual = tuples(find_similar_sets(df, threshold, crowded))
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[2] >= threshold])


@pytest.mark.parametrize(
    ("data", "large_basket"), [("small", 4), ("small", 99), ("awkward", 1)]
)
def test_splitting_baskets_preserves_pair_counts(
    spark, data_dirs, monkeypatch, data, large_basket
):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 3)
    pairs_df = baskets.items_bought_together(
        load_sales(spark, data_dirs[data]), 3, large_basket
    )
    expected = connect_duckdb(data_dirs[data]).sql(
        sql.build_statement("items_bought_together")
    )
    assert_same_rows(tuples(pairs_df, *expected.columns), expected.fetchall())


def test_lookup_join_handles_skew_with_aggregated_lookup_table(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
        plan = capture_query_plan(
            joined_df.groupBy("key").agg(F.max(F.col("id") + F.col("count"))), capsys
        )
    assert "skew=true" in plan


def test_lookup_join_never_broadcasts_left_side(spark, capsys):
    df = spark.range(1).toDF("key")
    lookup_df = spark.range(100).toDF("key")
    plan = capture_query_plan(joins.lookup_join(df, lookup_df, ["key"]), capsys)
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_mailing_list_handles_skewed_customer_and_email_keys(spark, capsys):
    contacts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS row_id",
        "string(if(id % 2 = 0, 101, id)) AS customer_code",
        "'' AS customer_name",
        "concat(if(id % 2 = 0, id, 1), '@x.example') AS email",
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = capture_query_plan(
            mailing_list(example.records(spark)._replace(contacts=contacts_df)), capsys
        )
    assert re.search(r"skew=true\) LeftAnti", plan) and re.search(
        r"skew=true\) LeftOuter", plan
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dirs, capsys):
    for loader in (load_sales, load_orders):
        code = capture_query_plan(
            loader(spark, data_dirs["small"], 2026), capsys, "codegen"
        )
        assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_sales_summary_prunes_unused_columns(spark, data_dirs, capsys):
    plan = capture_query_plan(
        summaries.summarize_sales(load_sales(spark, data_dirs["small"])), capsys
    )
    read_schema = re.search(r"ReadSchema: (.*)", plan)[1]
    assert "amount" in read_schema and not re.search(
        "item_|quantity|ship_year|received_at", read_schema
    )


def test_item_previews_apply_window_group_limit_before_shuffle(
    spark, data_dirs, capsys
):
    plan = capture_query_plan(
        summaries.build_item_previews(load_orders(spark, data_dirs["small"])), capsys
    )
    assert "row_number(), 4, Partial" in plan


@pytest.mark.parametrize(
    ("build", "scans"),
    [
        (mailing_list, 4),
        (lambda records: summaries.summarize_backlog(records.orders), 1),
        (lambda records: years.summarize_by_year(records.sales, records.orders), 2),
    ],
)
def test_each_table_is_scanned_once_without_pre_shuffle_sort(
    spark, data_dirs, capsys, build, scans
):
    plan = capture_query_plan(
        build(load_records(spark, data_dirs["small"])), capsys, "simple"
    )
    *fragments_above_scans, _ = plan.split("== Initial Plan ==")[0].split("FileScan")
    assert len(fragments_above_scans) == scans
    assert not any(
        "Sort" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )


def test_year_filter_is_applied_before_parsing(spark, data_dirs, capsys):
    plan = capture_query_plan(
        load_sales(spark, data_dirs["small"], [2025, 2026]), capsys
    )
    scan_filter = plan.split("Condition :")[1].split("\n\n")[0]
    assert "ship_year" in scan_filter and "IN (2025,2026)" in scan_filter


def make_stub_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={staging.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        staging.get_shared_folder(make_stub_session("yarn", "hdfs:///work"))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_folder(make_stub_session("yarn", None))


def test_config_overrides_existing_checkpoint_dir():
    session = make_stub_session("local[2]", None)
    session.sparkContext.setCheckpointDir("file:/elsewhere/1")
    assert staging.get_shared_folder(session) == "file:/elsewhere/1"
    session.conf[staging.CHECKPOINT_SETTING] = "file:///elsewhere/"
    assert staging.get_shared_folder(session) == "file:/elsewhere/1"
    session.conf[staging.CHECKPOINT_SETTING] = "hdfs:///work"
    assert staging.get_shared_folder(session) == "hdfs:///work"
