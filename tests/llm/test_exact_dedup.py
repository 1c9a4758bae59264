import pytest
from pyspark.sql import functions as F

from clientela.llm import queries
from clientela.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, tuples

SHARED_PREFIX = generate_text("shared opening", 40)
ROWS = [
    *((i, "hot" + " " * (i % 7) + "text") for i in range(300)),
    *((300 + i, f"{SHARED_PREFIX} {i % 50}") for i in range(120)),
    (500, "a\N{NO-BREAK SPACE}b"),
    (501, "a b"),
    (502, "A b"),
    *EDGE_CASE_ROWS,
]


def test_query_matches_reference_sql(spark, sample_dir, sample):
    actual = tuples(queries.exact_duplicates(spark, sample_dir))
    assert_same_rows(actual, run_reference_sql("exact_duplicates", **sample))


@pytest.mark.parametrize(
    ("rows", "slices"), [(ROWS, 1), (ROWS, 23), (EDGE_CASE_ROWS, 40), ([], 4)]
)
def test_duplicate_groups_are_independent_of_partition_count(spark, rows, slices):
    result_df = find_exact_duplicates(documents(spark, rows), slices).drop("text_key")
    assert_same_rows(
        tuples(result_df), run_reference_sql("exact_duplicates", documents=table(rows))
    )


def test_skewed_group_is_spread_across_partitions(spark):
    result_df = find_exact_duplicates(
        spark.range(4000).toDF("doc_id").withColumn("text", F.lit("a")), 8
    )
    row_counts = [spark.read.parquet(file).count() for file in result_df.inputFiles()]
    assert len(row_counts) == 8 and max(row_counts) < 1000
    assert tuples(result_df.filter("kept"), "doc_id", "group_size") == [(0, 4000)]


def test_keeps_longest_duplicate_once_and_preserves_columns(spark, as_if_large):
    rows = [
        (1, "ab"),
        (3, "a  b"),
        (2, " a b"),
        (4, "c"),
        (4, "c"),
        (4, "d"),
        (None, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, " a b"), (4, "c"), (4, "d"), (None, None)]
    assert_same_rows(tuples(deduplicated_df, "doc_id", "text"), expected)
