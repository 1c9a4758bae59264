import pyarrow.parquet as pq
import pytest

from clientela.llm import queries
from clientela.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    replace_words,
    generate_text,
    table,
)
from tests.support import assert_same_rows, tuples

QUESTION = generate_text("question", 30)
SHORT = "two plus two is four"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, QUESTION),
    (2, QUESTION[:150] + " and then it differs"),
    (3, SHORT),
    (3, SHORT),
    (4, "Zugzwang"),
    (5, "red herring"),
    (6, "again " * 20),
    (7, None),
    (8, "?!"),
    (None, "no item id"),
]
ROWS = [
    (1, QUESTION.replace(" ", ",\n").replace("a", "A")),
    (2, f"{generate_text(2, 50)} {replace_words(QUESTION, 14)} {generate_text(3, 50)}"),
    (3, replace_words(QUESTION, 12, 24)),
    (4, f"{SHORT} {generate_text(4, 95)}"),
    (5, f"{generate_text(5, 96)} {SHORT}"),
    (6, "a red herring, a red, a herring, zugzwang"),
    (7, "four is two plus two"),
    (8, "no item id"),
    *EDGE_CASE_ROWS,
]


def test_query_matches_reference_sql(spark, sample_dir, sample):
    actual = tuples(queries.benchmark_overlap(spark, sample_dir))
    assert_same_rows(actual, run_reference_sql("benchmark_overlap", **sample))
    assert any(row[-1] for row in actual)


@pytest.mark.parametrize(
    ("rows", "items"), [(ROWS, BENCHMARK_ITEMS), (ROWS, []), ([], BENCHMARK_ITEMS)]
)
def test_edge_cases_match_reference_sql(spark, tmp_path, as_if_large, rows, items):
    tables = {"documents": table(rows), "benchmark": table(items, "item_id")}
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    result_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert_same_rows(
        tuples(result_df), run_reference_sql("benchmark_overlap", **tables)
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = documents(spark, ROWS[3:5])
    benchmark_df = spark.createDataFrame(table(BENCHMARK_ITEMS, "item_id"))
    overlaps_df = find_contamination(docs, benchmark_df)
    actual = tuples(overlaps_df, "doc_id", "spans", "item_ids", "contaminated")
    assert sorted(actual) == [(4, [(0, 5)], ["3"], True), (5, [(96, 5)], ["3"], False)]
    assert tuples(drop_contaminated(docs, benchmark_df), "doc_id", "words") == [
        (5, "extra")
    ]
