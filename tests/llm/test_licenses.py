import pyarrow.parquet as pq
import pytest

from clientela.llm import queries
from clientela.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from clientela.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
    table,
)
from tests.support import assert_same_rows, tuples

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
ROWS = [
    (1, "CC BY cc-by cc_by, cc cc by by"),
    (2, "All\nRights...RESERVED"),
    (3, "general public licenses; all rights; public license; écc by"),
    (4, "the General Public License all rights reserved cc"),
    (5, "ends in cc by"),
    (5, "ends in cc by"),
    (5, "same id, all rights reserved"),
    (None, "cc by"),
    *EDGE_CASE_ROWS,
]


def compute_baseline_findings(doc_id, text):
    words = split_normalized_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    joined_labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), starts[0], starts[-1], joined_labels


def assert_includes_baseline_findings(actual, rows):
    assert_same_rows(
        [row[:6] for row in actual], [compute_baseline_findings(*row) for row in rows]
    )
    for *_, baseline_labels, labels, score in actual:
        assert set(baseline_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert_includes_baseline_findings(
        tuples(queries.license_labels(spark, sample_dir)), sample_rows
    )


@pytest.mark.parametrize("rows", [ROWS, []])
def test_edge_cases_match_brute_force(spark, tmp_path, as_if_large, rows):
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    assert_includes_baseline_findings(
        tuples(queries.license_labels(spark, str(tmp_path))), rows
    )


def test_edited_notice_matches_as_one_span_across_alignment_diagonals(spark):
    notice = split_normalized_words(
        next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")
    )
    edited_notice = [*notice[:6], "a", "b", *notice[6:18], *notice[19:]]
    texts = {
        1: [generate_text(1, 10), *edited_notice, generate_text(2, 10)],
        2: notice + notice,
        3: notice[:12],
        4: sorted(notice),
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    result_df = scan_licenses(documents(spark, rows))
    matches_by_doc = {row.doc_id: row.matches for row in result_df.collect()}
    spans = {
        doc_id: [(m.label, m.start, m.end) for m in matches]
        for doc_id, matches in matches_by_doc.items()
    }
    assert spans == {
        1: [("mit", 10, 10 + len(edited_notice))],
        2: [("mit", 0, len(notice)), ("mit", len(notice), 2 * len(notice))],
        3: [],
        4: [],
    }
    assert 0.9 < matches_by_doc[1][0].similarity < matches_by_doc[2][0].similarity == 1


def test_custom_templates_require_at_least_one_word(spark):
    docs = documents(spark, [(1, "strictly Confidential")])
    (row,) = scan_licenses(
        docs, [LicenseTemplate("private", "confidential", exact=True)]
    ).collect()
    assert [(match.label, match.start) for match in row.matches] == [("private", 1)]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(docs, [LicenseTemplate("blank", "...")])
