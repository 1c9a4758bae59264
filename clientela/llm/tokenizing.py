"""Encode texts as token ids within tasks, using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeated. If tokenization never crosses word boundaries, each worker
encodes a word once and caches the result, which produces the same ids several times faster.
Other tokenizers fall back to encoding whole texts.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clientela.llm import scanning
from clientela.llm.corpus import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
LETTERS = ascii_letters.encode()
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# UTF-8 leading bytes that never start whitespace. C2 and E1 to E3 can, so they are excluded.
NON_WHITESPACE_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Per-word encoding is enabled only if it matches whole-text encoding on this text.
PROBE_TEXT = "The cat's  hat, it 's\n\nNew York.\nline \n 12 345\tÉcole été x ... (a) a,b! 東京 タワー \n"


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], "Encoder"]:
    """Return a getter for the worker's cached encoder. Only the driver reads the file."""
    return cache_per_worker(
        spark, partial(Encoder, Path(vocabulary).read_text("utf-8"))
    )


class Encoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._bounds = np.zeros(1, np.int64)

        self._spelling = _spelling(self._tokenizer)
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._solid = NON_WHITESPACE_BYTES.translate(
            None, bytes(token.content.encode()[0] for token in added_tokens)
        )
        self._marks = punctuation.encode().translate(
            None, "".join(map(str, added_tokens)).encode()
        )
        is_tag = re.compile(r"[<\[]\S+").fullmatch
        is_split_unsafe = any(
            t.lstrip or t.rstrip or not is_tag(t.content) for t in added_tokens
        )
        expected_ids = self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        if (
            is_split_unsafe
            or self.encode(pa.array([PROBE_TEXT]), 0)[0][:-1].tolist() != expected_ids
        ):
            self._solid = b""
            self._marks = b""
            self._plain_word = re.compile("(?!)")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        data, offsets = scanning.to_utf8_buffer(texts)
        split_offsets = self._cuts(data, offsets)
        cache_indices = self._look_up(
            scanning.to_binary_column(np.frombuffer(data, np.uint8), split_offsets)
        )
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - starts
        bounds = scanning.lengths_to_bounds(counts)[
            np.searchsorted(split_offsets, offsets)
        ]
        ids = np.insert(
            self._ids[scanning.concat_ranges(starts, counts)], bounds[1:], end_id
        )
        return ids, bounds + np.arange(len(bounds))

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: text boundaries, a space or newline before a word, punctuation after one."""
        byte_values = np.frombuffer(data, np.uint8)
        can_start_word = np.append(scanning.byte_mask(data, self._solid), False)
        can_start_word[offsets] = False
        is_line_break = (byte_values == ord("\n")) & can_start_word[1:]
        is_split = np.append(
            (byte_values == ord(" ")) & can_start_word[1:] | is_line_break, False
        )
        is_split[1:] |= is_line_break
        is_split[1:-1] |= (
            scanning.byte_mask(data, LETTERS)[:-1]
            & scanning.byte_mask(data, self._marks)[1:]
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > CACHE_BYTES:
            # Evict the newer half, since the words cached first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        dict_encoded = pc.dictionary_encode(words)
        matches = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> None:
        is_plain_word = self._plain_word.fullmatch
        tokenize = self._tokenizer.model.tokenize
        ids, ends = [], []
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            if is_plain_word(word):
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            ends.append(len(ids))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.array(ends, np.int64)
        )
        self._ids = np.append(self._ids, np.array(ids, TOKEN_ID_DTYPE))


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each in-word letter to its normalised, pre-tokenized form.

    Words made of these letters can be passed directly to the model, in a third of the time.
    """

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return " ".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    if tokenizer.pre_tokenizer is None or preprocess("a") != "a":
        return {}
    matches = {
        ord(x): re.fullmatch(r"a(\S+)a", preprocess(f"a{x}a")) for x in LATIN_LETTERS
    }
    return {ord(" "): preprocess(" a")[:-1]} | {
        code: match[1] for code, match in matches.items() if match
    }
