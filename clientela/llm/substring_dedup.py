"""Remove substrings that occur in an earlier document, using fixed-block anchors to find them.

Each text is split into non-overlapping blocks (anchors), each just over half a window long.
Every window contains a whole anchor, so probing the anchors with the block at every word position
finds all duplicates. Both sides of a match are extended to the surrounding windows, and matching
windows are merged into maximal duplicate spans.

Documents are hash-partitioned into shards and keys into lanes, both of bounded size. Each shard
deduplicates its keys and packs them into one binary packet per lane, so a passage shared by a third
of the corpus costs one entry per shard. Blocks use short keys, since a false positive only wastes an
extension. Windows must match on both lane and 64-bit fingerprint, giving about one false match per
10**13 windows at any corpus size.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm import scanning
from clientela.llm.corpus import ROW_KEY, broadcast_if_small, materialise, texts
from clientela.plans.joins import lookup_join
from clientela.plans.staging import get_task_count

WINDOW_WORDS = 13
SHARD_BYTES = 6 << 20
ROW_BYTES = 64
# Identical rows hash to the same shard. Above this many bytes, process only one copy to avoid skew.
HOT_BYTES = SHARD_BYTES // 8
LANE_BASE = 0xD1342543DE82EF95
PACKET_SCHEMA = "shard int, lane int, entries binary"
RESULT_SCHEMA = """doc_id bigint, text_key bigint, n_words bigint, n_removed bigint,
    repeats array<struct<start bigint, end bigint>>, kept_text string"""
# The lowest bit of a block entry flags whether the block is an anchor in that shard.
BLOCK_ENTRY_DTYPE = np.dtype("<u4")
WINDOW_ENTRY_DTYPE = np.dtype([("fingerprint", "<u8"), ("first_doc", "<i8")])


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shards: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim against the original input. Each row
    gets ``n_words``, ``n_removed``, the maximal ``repeats`` (zero-based word offsets ``start`` and
    exclusive ``end``) and ``kept_text``, joined by single spaces. Duplicates within a document or
    between rows with the same id are kept. Null ids sort last, and a null text has no words.
    ``shards`` controls partitioning only and does not affect the result.
    """
    rows = texts(docs)
    row_counts = materialise(
        rows.groupBy(*ROW_KEY, F.octet_length("text").alias("size")).count()
    )
    size = F.col("size") + ROW_BYTES
    count = F.col("count")
    is_hot_key = (count - 1) * size > HOT_BYTES
    total_bytes, has_hot_keys = row_counts.agg(
        F.sum(count * size), F.bool_or(is_hot_key)
    ).first()
    shards = shards or max(
        get_task_count(docs.sparkSession), ceil((total_bytes or 0) / SHARD_BYTES)
    )
    if not has_hot_keys:
        return _cut_in_shards(rows, window, shards).drop("text_key")

    hot_keys = broadcast_if_small(row_counts.filter(is_hot_key).select(*ROW_KEY))

    def split_by_hot_keys(df: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(df, hot_keys, ROW_KEY, how)
            for how in ("left_semi", "left_anti")
        ]

    hot_rows, other_rows = split_by_hot_keys(rows)
    results = materialise(
        _cut_in_shards(
            other_rows.union(materialise(hot_rows.distinct())), window, shards
        )
    )
    hot_results, other_results = split_by_hot_keys(results)
    return other_results.union(
        lookup_join(hot_rows.select(*ROW_KEY), hot_results, ROW_KEY, "left")
    ).drop("text_key")


def _cut_in_shards(rows: DataFrame, window: int, shards: int) -> DataFrame:
    """Probe, extend and deduplicate in three passes over the shards, reducing by lane in between."""
    shard = F.pmod(F.xxhash64(*ROW_KEY), F.lit(shards)).cast("int").alias("shard")
    by_shard = rows.select(shard, *ROW_KEY, "text").groupBy("shard")

    def reduce_by_lane(
        packets: DataFrame, reducer: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return materialise(packets.groupBy("lane").applyInArrow(reducer, PACKET_SCHEMA))

    def probe_anchors(shard_docs: pa.Table) -> pa.Table:
        return _Shard(shard_docs, window, shards).block_packets()

    def extend_matches(shard_docs: pa.Table, matches: pa.Table) -> pa.Table:
        return _Shard(shard_docs, window, shards).window_packets(matches)

    def remove_duplicates(shard_docs: pa.Table, replies: pa.Table) -> pa.Table:
        matches = replies.filter(replies["is_hit"])
        duplicates = replies.filter(pc.invert(replies["is_hit"]))
        return _Shard(shard_docs, window, shards).without_repeats(matches, duplicates)

    matches = reduce_by_lane(
        by_shard.applyInArrow(probe_anchors, PACKET_SCHEMA), _find_anchor_matches
    )
    candidates = by_shard.cogroup(matches.groupBy("shard")).applyInArrow(
        extend_matches, PACKET_SCHEMA
    )
    duplicates = reduce_by_lane(candidates, _find_duplicate_windows)
    replies = matches.withColumn("is_hit", F.lit(True)).union(
        duplicates.withColumn("is_hit", F.lit(False))
    )
    return by_shard.cogroup(replies.groupBy("shard")).applyInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


def _find_anchor_matches(lane: pa.Table) -> pa.Table:
    """Return the lane's blocks that occur in multiple shards and are an anchor in at least one."""
    entries, packet_indices = _unpack_packets(lane, BLOCK_ENTRY_DTYPE)
    _, block_indices, counts = np.unique(
        entries >> 1, return_inverse=True, return_counts=True
    )
    is_match = (counts > 1) & (np.bincount(block_indices, entries & 1) > 0)
    return _build_reply_packets(lane, entries, packet_indices, is_match[block_indices])


def _find_duplicate_windows(lane: pa.Table) -> pa.Table:
    """Return the lane's windows that occur in an earlier document in another shard."""
    entries, packet_indices = _unpack_packets(lane, WINDOW_ENTRY_DTYPE)
    min_doc_ids = _min_per_key(entries["fingerprint"], entries["first_doc"])
    return _build_reply_packets(
        lane, entries, packet_indices, entries["first_doc"] > min_doc_ids
    )


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    min_values = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_values, key_indices, values)
    return min_values[key_indices]


def _unpack_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return all entries in ``packets`` and the index of each entry's source packet."""
    payloads = packets["entries"].to_pylist()
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        np.arange(len(payloads)), counts
    )


def _build_reply_packets(
    lane: pa.Table, entries: np.ndarray, packet_indices: np.ndarray, mask: np.ndarray
) -> pa.Table:
    bounds = scanning.run_bounds(packet_indices[mask])
    routing_keys = lane.select(["shard", "lane"]).take(
        packet_indices[mask][bounds[:-1]]
    )
    return routing_keys.append_column(
        "entries", scanning.to_binary_column(entries[mask], bounds)
    )


class _Shard:
    """The documents in one shard, with words indexed consecutively across documents."""

    def __init__(self, docs: pa.Table, window: int, n_lanes: int):
        self.docs = docs
        self.window = window
        self.lanes = n_lanes
        self.block = (window + 1) // 2
        self.words = scanning.split(
            *scanning.to_utf8_buffer(docs["text"].combine_chunks())
        )
        self.hashes = self.words.hashes()
        self.lengths = np.diff(self.words.bounds)

    def block_packets(self) -> pa.Table:
        """Pack each distinct block, flagged if it is an anchor anywhere in the shard."""
        keys = np.sort(self._blocks()[1])
        keys = keys[scanning.run_bounds(keys >> 1)[1:] - 1]
        return self._packets(keys >> 32, keys.astype(BLOCK_ENTRY_DTYPE))

    def window_packets(self, matches: pa.Table) -> pa.Table:
        """Pack each distinct window around a match with its smallest ``doc_id`` in the shard."""
        starts, fingerprints, doc_ids = self._extend(matches)
        entries = np.empty(len(starts), WINDOW_ENTRY_DTYPE)
        entries["fingerprint"] = fingerprints
        entries["first_doc"] = _min_per_key(fingerprints, doc_ids)
        unique_indices = np.unique(fingerprints, return_index=True)[1]
        lanes = (
            scanning.rolling_hash(self.hashes, self.window, LANE_BASE)[
                starts[unique_indices]
            ]
            % self.lanes
        )
        order = np.argsort(lanes)
        return self._packets(lanes[order], entries[unique_indices[order]])

    def without_repeats(self, matches: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Return result rows with local duplicate windows and cross-shard ``duplicates`` removed."""
        starts, fingerprints, doc_ids = self._extend(matches)
        remote_fingerprints = np.ascontiguousarray(
            _unpack_packets(duplicates, WINDOW_ENTRY_DTYPE)[0]["fingerprint"]
        )
        is_duplicate = doc_ids > _min_per_key(fingerprints, doc_ids)
        is_duplicate |= np.asarray(
            pc.is_in(fingerprints, pa.array(remote_fingerprints))
        )
        is_removed = self._covered(starts[is_duplicate], self.window)
        kept_indices = np.flatnonzero(~is_removed)
        kept_bounds = np.searchsorted(kept_indices, self.words.bounds)
        return pa.table(
            {
                **{name: self.docs[name] for name in ROW_KEY},
                "n_words": self.lengths,
                "n_removed": self.lengths - np.diff(kept_bounds),
                "repeats": self._runs(is_removed),
                "kept_text": self._joined(kept_indices, kept_bounds),
            }
        )

    def _packets(self, lanes: np.ndarray, entries: np.ndarray) -> pa.Table:
        bounds = scanning.run_bounds(lanes)
        return pa.table(
            {
                "shard": pa.repeat(self.docs["shard"][0], len(bounds) - 1),
                "lane": lanes[bounds[:-1]].astype(np.int32),
                "entries": scanning.to_binary_column(entries, bounds),
            }
        )

    def _blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's start and key (high 32 bits: lane, low 32 bits: entry)."""
        counts = np.where(self.lengths >= self.window, self.lengths - self.block + 1, 0)
        doc_starts = self.words.bounds[:-1]
        starts = scanning.concat_ranges(doc_starts, counts)
        is_anchor = (starts - np.repeat(doc_starts, counts)) % self.block == 0
        hashes = scanning.rolling_hash(self.hashes, self.block)[starts]
        lanes = (hashes >> 32) * np.uint64(self.lanes) >> 32
        return starts, lanes << 32 | hashes & 0xFFFFFFFE | is_anchor

    def _extend(self, matches: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, fingerprint and ``doc_id`` of each window around an anchor match.

        ``matches`` holds the cross-shard matches. Matches within the shard are found here,
        excluding an anchor's match with itself.
        """
        starts, keys = self._blocks()
        entries, packet_indices = _unpack_packets(matches, BLOCK_ENTRY_DTYPE)
        lanes = matches["lane"].to_numpy().astype(np.uint64)[packet_indices]
        anchor_keys = np.concatenate([lanes << 32 | entries, keys[keys & 1 == 1]]) >> 1
        anchor_indices = (
            pc.index_in(keys >> 1, pa.array(anchor_keys)).fill_null(-1).to_numpy()
        )
        starts = starts[anchor_indices >= 0]
        anchor_indices = anchor_indices[anchor_indices >= 0]
        is_match = (anchor_indices < len(entries)) | (
            np.bincount(anchor_indices)[anchor_indices] > 1
        )

        lookback = self.window - self.block
        is_candidate = self._covered(starts[is_match] - lookback, lookback + 1)
        window_counts = np.maximum(self.lengths - self.window + 1, 0)
        starts = scanning.concat_ranges(self.words.bounds[:-1], window_counts)
        starts = starts[is_candidate[starts]]
        doc_ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        fingerprints = scanning.rolling_hash(self.hashes, self.window)[starts]
        return starts, fingerprints, doc_ids[self.words.owners()[starts]]

    def _covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words in any span of ``length`` words beginning at ``starts``."""
        size = len(self.hashes) + 1
        start_counts = np.bincount(np.maximum(starts, 0), minlength=size)
        return (
            np.cumsum(start_counts - np.bincount(starts + length, minlength=size))[:-1]
            > 0
        )

    def _runs(self, is_removed: np.ndarray) -> pa.Array:
        runs = scanning.split(is_removed.tobytes(), self.words.bounds, b"\0")
        doc_starts = self.words.bounds[runs.owners()]
        spans = [runs.starts - doc_starts, runs.ends - doc_starts]
        return pa.ListArray.from_arrays(
            runs.bounds.astype(np.int32),
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        )

    def _joined(self, kept_indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        byte_offsets = np.column_stack([self.words.starts, self.words.ends]).ravel()
        data = np.frombuffer(self.words.data, np.uint8)
        words_and_separators = scanning.to_binary_column(
            data, np.append(byte_offsets, len(data))
        )
        words = pa.ListArray.from_arrays(
            bounds.astype(np.int32), words_and_separators.take(2 * kept_indices)
        )
        return pc.binary_join(words, b" ").cast(pa.string())
