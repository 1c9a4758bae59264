import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clientela.llm import pfor, queries, tokenizing
from clientela.llm.token_files import TokenFile, read_token_files, write_token_files
from clientela.llm.tokenizing import Encoder, get_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, tuples

BYTE_BPE = queries.FILE_VOCABULARY
WORD_BPE = queries.PACKING_VOCABULARY
TEXT_FRAGMENTS = [
    *" \n\n \t\r'.,|<1aΣéİǅß\x1c\x85\xa0́ 　🙂",
    "'s",
    "The",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str())


def get_reference_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(encoder(name), texts) == [
        get_reference_token_ids(name, text, 7) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encode_texts(encoder(BYTE_BPE), [text]) == [
            get_reference_token_ids(BYTE_BPE, text, 7)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(tokenizer(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one\ntwo three").ids
    assert encode_texts(Encoder(json.dumps(config)), ["one\ntwo three"]) == [
        [*expected, 7]
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0),
)
def test_pfor_blocks_round_trip(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    inliers = rng.integers(0, 2**bits, count)
    outliers = rng.integers(2**32 - 9, 2**32, count)
    values = np.where(rng.random(count) < 0.03, outliers, inliers).astype(np.uint32)
    encoded, offsets = pfor.encode(values, percentile)
    assert pfor.decode(encoded, offsets[:-1])[:count].tolist() == values.tolist()


def test_outlier_does_not_increase_block_bit_width():
    values = np.array(
        [1_000_000 + i % 8 for i in range(127)] + [4_000_000_000], np.uint32
    )
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 1 + 4
    assert (
        len(pfor.encode(values)[0]) == header_bytes + bit_plane_bytes + exception_bytes
    )


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array(get_reference_token_ids(BYTE_BPE, text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(tuples(queries.round_trip_tokens(spark, sample_dir)), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, as_if_large, rows
):
    folder = str(tmp_path / "più token")
    write_token_files(
        documents(spark, rows), folder, get_vocabulary_path(BYTE_BPE), end_id=2**32 - 1
    )
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        [
            (doc_id, get_reference_token_ids(BYTE_BPE, text, 2**32 - 1))
            for doc_id, text in rows
        ],
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    token_counts = [row.n_tokens for row in actual]
    assert [row.start for row in actual] == [
        sum(token_counts[:i]) for i in range(len(rows))
    ]
    assert (len(list(Path(folder).glob("*.pfor"))) > 1) == bool(rows)


def test_token_files_support_range_reads_and_reject_truncation_and_overwrite(
    spark, tmp_path
):
    text = generate_text(1, 1000)
    folder = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(1, text)]), str(folder), get_vocabulary_path(BYTE_BPE), 2
    )
    content = next(folder.glob("*.pfor")).read_bytes()
    token_slice = TokenFile(pa.BufferReader(content)).ids(250, 900)
    assert token_slice.tolist() == get_reference_token_ids(BYTE_BPE, text, 2)[250:900]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(folder), get_vocabulary_path(BYTE_BPE), 2
        )
