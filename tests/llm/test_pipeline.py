"""End-to-end tests on sample documents with injected duplicates, spam and benchmark leaks."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from clientela.llm.corpus import materialise
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words
from tests.llm.test_packing import assert_packed
from tests.support import tuples


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialise(stage(spark, docs, data_dir))
    return results


def test_each_stage_drops_only_its_injected_rows(
    spark, sample_dir, sample, sample_rows
):
    high_quality_ids = {
        row["doc_id"] for row in sample["labels"].to_pylist() if row["quality"] == 1
    }
    texts = [
        text
        for doc_id, text in sample_rows
        if doc_id in high_quality_ids and 1500 < len(text) < 2500
    ]
    first, second, third, fourth = list({text[:40]: text for text in texts}.values())[
        :4
    ]
    benchmark_text = max(sample["benchmark"]["text"].to_pylist(), key=len)
    rows = [
        (1, first + "\n"),
        (2, second),
        (3, third),
        (10, "BUY!! NOW!! " * 200),
        (20, first),
        (30, second.replace(second.split()[0], replace_words("word", 0), 1)),
        (40, f"{fourth}\n{benchmark_text}"),
    ]
    docs = documents(spark, rows)
    *filtered_dfs, packed_df = run_stages(spark, docs, sample_dir).values()
    assert all(df.columns == docs.columns for df in filtered_dfs)
    assert [sorted(key for (key,) in tuples(df, "doc_id")) for df in filtered_dfs] == [
        [1, 2, 3, 20, 30, 40],
        [1, 2, 3, 30, 40],
        [1, 2, 3, 40],
        [1, 2, 3],
    ]
    assert_packed(tuples(packed_df.drop("ids")), rows[:3], 4096)


@pytest.mark.parametrize(
    ("name", "dropped"), [("exact_dedup", 6), ("near_dedup", 2), ("decontamination", 0)]
)
def test_stage_drops_expected_number_of_edge_case_rows(
    spark, sample_dir, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_ROWS), sample_dir
    )
    assert filtered_df.count() == len(EDGE_CASE_ROWS) - dropped


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_all_stages_handle_edge_cases_and_empty_input(spark, sample_dir, rows):
    results = run_stages(spark, documents(spark, rows), sample_dir)
    retained_rows = tuples(results["decontamination"], "doc_id", "text")
    assert set(retained_rows) <= set(rows)
    assert_packed(tuples(results["packing"].drop("ids")), retained_rows, 4096)


def test_packing_is_correct_after_task_retries(spark, sample_dir, sample_rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("stands in for a lost executor")

    docs = documents(spark, sample_rows[:60])
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    packed_df = corpus_pipeline.pack(spark, flaky_df, sample_dir)
    assert_packed(tuples(packed_df.drop("ids")), sample_rows[:60], 4096)


def test_full_pipeline_retains_most_sample_documents(spark, sample_dir, sample_rows):
    chunks = tuples(corpus_pipeline.run(spark, sample_dir).drop("ids"))
    retained_ids = {doc_id for doc_id, *_ in chunks}
    assert 0.6 * len(sample_rows) < len(retained_ids) < 0.9 * len(sample_rows)
    assert_packed(chunks, [row for row in sample_rows if row[0] in retained_ids], 4096)
